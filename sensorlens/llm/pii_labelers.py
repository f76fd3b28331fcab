"""PII kinds, the regexes that extract their candidate spans, and the labelers that vote on them.

A labeler votes 1 for PII, -1 for not PII, or 0 to abstain. Patterns use possessive quantifiers and match only
at the start of a character run, so long runs cause neither quadratic backtracking nor a stack overflow.
They match exactly what their unoptimized equivalents would.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlens.llm.spans import bind_once

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = """Alice Andrew Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emily
    Emma Francisco François George Hans Helen Isabel Jacques James Jane Javier Jean Jennifer Jessica John José Joseph
    Juan Julia Jürgen Karen Klaus Laura Linda Lisa Louis Lucía Manuel Margaret Maria María Marie Mary Matthew Michael
    Monika Nancy Nathalie Olivia Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang""".split()
FAMILY_NAMES = """Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García González Hernández
    Jackson Johnson Jones Lefebvre López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Rodríguez Sánchez
    Schmidt Schneider Smith Taylor Thompson Wagner Weber Williams Wilson""".split()
# Words that precede a name but are not part of it.
HONORIFICS = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Señor Señora Sr Sra".split()
GREETINGS = (
    "Ask Call Contact Dear Hello Hi Meet Regards Signed Sincerely Thanks".split()
)
# Words indicating that a capitalized phrase names an organization, place or other non-person entity.
INSTITUTIONS = """Airport Bank Bridge City College Company Corporation Foundation Hospital Inc Institute Library License
    Ltd Museum Public Republic School Software States Station Street United University""".split()
STREET_TYPES = "Street St Avenue Ave Road Rd Lane Ln Drive Boulevard Blvd Court Way Place Square".split()
# Context words indicating that the following number or code is a non-personal identifier.
COUNTER_CUES = "build checksum commit digest doi hash invoice isbn md5 model order release serial sha sku version"

_NEVER_MATCH = "(?!)"


def _any_word_pattern(words: list[str] | str) -> str:
    """Build a regex that matches any of ``words`` as a whole word."""
    alternatives = "|".join(words.split() if isinstance(words, str) else words)
    return rf"(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return value.rlike(rf"\A(?>{octet}\.){{3}}{octet}\z")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 16 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def is_valid(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(
            False
        )

    return bind_once(_extract_digits(value), is_valid)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """

    def mod97_step(acc: Column, character: Column) -> Column:
        return (
            acc * F.when(character <= "9", 10).otherwise(100)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    rearranged = F.regexp_replace(F.replace(value, F.lit(" ")), r"\A(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rearranged, ""), F.lit(0), mod97_step) == 1


def _match_or_abstain(pattern: str) -> Callable[[Column], Column]:
    """Build a format check that returns true if ``pattern`` matches and null (abstain) otherwise."""
    return lambda value: F.when(value.rlike(pattern), True)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidates. If ``trigger`` is set, only texts containing one of its characters are
    searched. ``well_formed`` returns true, false or null for a candidate. If the kind is ``certain``, a
    well-formed candidate is PII regardless of the other votes. ``known`` and ``harmless`` are gazetteers
    matched against the candidate, and ``cues`` are context words matched just before it.
    """

    name: str
    pattern: str
    trigger: str | None
    well_formed: Callable[[Column], Column]
    cues: str
    known: str = _NEVER_MATCH
    harmless: str = _NEVER_MATCH
    certain: bool = False


_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_EMAIL_CUES = "contact correo courriel email mail mailto reach write"
# Placeholder numbers used in forms and manuals, such as all zeros or 123456.
_PLACEHOLDER_NUMBER = r"\A[^1-9]*+\z|\A\D*+123\D?45\D?6"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
        _EMAIL_CUES,
        known=r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)\z",
        harmless=r"(?i)\A(?:admin|info|no-?reply|postmaster|sales|support|webmaster)@",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "0-9",
        _is_ip_address,
        "address client host ip login server",
        harmless=r"\A(?:0|127|255)\.",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        "0-9",
        _is_card_number,
        "amex card carte credit debit karte mastercard tarjeta visa",
        known=r"\A(?:3[47](?:\D?\d){13}|(?:4\d|5[1-5]|6[05])(?:\D?\d){14})\z",
        harmless=_PLACEHOLDER_NUMBER,
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "0-9",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        _PHONE_CUES,
        known=r"\A\+(?:1|33|34|44|49)[ (.-]",
        harmless=_PLACEHOLDER_NUMBER,
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        "0-9",
        _match_or_abstain(r"\A(?:\([0-9]{3}\) ?|[0-9]{3}-)[2-9][0-9]{2}-"),
        _PHONE_CUES,
        harmless=rf"\A\(?8(?:00|66|77|88)|{_PLACEHOLDER_NUMBER}",
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        r"\[(",
        _match_or_abstain(r"\[at]|[\[(]dot[\])]"),
        _EMAIL_CUES,
        known=r"(?i)\b(?:com|de|edu|es|fr|gov|net|org|uk)\z",
    ),
    PiiKind(
        "national_id",
        r"(?=[0-9])(?<![\w-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![ -]?[0-9])",
        "0-9",
        _match_or_abstain(r"\A(?!000|666|9)...-(?!00)..-(?!0000)"),
        "security social ssn taxpayer",
        harmless=_PLACEHOLDER_NUMBER,
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        "0-9",
        _is_iban,
        "account bank compte cuenta iban konto transfer",
        known=r"\A(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        "0-9",
        _match_or_abstain(r"\A(?:AKIA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36})\z"),
        "apikey auth bearer credential key passwd password secret token",
        known=r"\A(?:AKIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-)",
        harmless=r"(?i)example|placeholder|xxxx",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<!\w[0-9])[0-9]{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {_any_word_pattern(STREET_TYPES)}",
        "0-9",
        _match_or_abstain(r"\A[1-9][0-9]{0,2} "),
        "address at deliver lives resides ship",
        known=_any_word_pattern("Street Avenue Road Lane Boulevard") + r"\z",
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_word_pattern(GREETINGS)})"
        rf"(?:{_any_word_pattern(HONORIFICS)}\.?|\p{{Lu}}\p{{Ll}}++)(?: \p{{Lu}}\.)?(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        None,
        _match_or_abstain(rf"\A{_any_word_pattern(HONORIFICS)}"),
        "author contact dear name named patient regards signed sincerely",
        known=_any_word_pattern([*GIVEN_NAMES, *FAMILY_NAMES]),
        harmless=_any_word_pattern(INSTITUTIONS),
    ),
)

LABELERS = ("format", "boundary", "gazetteer", "harmless_list", "cue", "counter_cue")
# Categorical span features that the classifier uses alongside the votes, mapped to their cardinalities.
TRAITS = {"length": 6, "digit_share": 4, "lead": 4}


def votes(kind: PiiKind, span: Column) -> list[Column]:
    """Return the votes in ``LABELERS`` order: two pattern, two gazetteer and two context labelers."""

    def vote(condition: Column, sign: int) -> Column:
        return F.when(condition, sign).otherwise(0)

    def is_preceded_by(words: str) -> Column:
        return span["before"].rlike(
            rf"(?iu){_any_word_pattern(words)}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
        )

    value = span["value"]
    return [
        F.coalesce(kind.well_formed(value).cast("int") * 2 - 1, F.lit(0)),
        vote(
            span["before"].rlike(r"[\w/]\z") | span["after"].rlike(r"\A(?:[\w/]|\.\w)"),
            -1,
        ),
        vote(value.rlike(kind.known), 1),
        vote(value.rlike(kind.harmless), -1),
        vote(is_preceded_by(kind.cues), 1),
        vote(is_preceded_by(COUNTER_CUES), -1),
    ]


def traits(span: Column) -> list[Column]:
    """Return the zero-based category index of each feature in ``TRAITS``."""
    value = span["value"]
    left_context = span["before"]
    lead = F.when(left_context.rlike(r"(?:\A|\n)\z"), 0).when(
        left_context.rlike(r"[:=]\W{0,3}\z"), 1
    )
    return [
        F.least(F.floor(F.length(value) / 8), F.lit(5)).cast("int"),
        F.floor(F.length(_extract_digits(value)) * 3 / F.length(value)).cast("int"),
        lead.when(left_context.rlike(r"\p{L} \z"), 2).otherwise(3),
    ]
