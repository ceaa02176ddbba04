"""High-recall PII candidate generation and feature extraction.

Candidate spans may overlap. All patterns are possessive or bounded and match only from the start of
a run of their characters, so Java evaluates them in linear time and without recursion.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns
from loanbook.llm.span_columns import regex_matches

# Context keywords for each kind of PII. Kinds are reported in this order.
CUES = {
    "email": ("email", "e-mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ip address", "host", "client", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "call",
        "tel",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
# Context keywords suggesting that the number after them is not PII.
NEGATIVE_CUES = tuple(
    "order invoice serial version isbn tracking sku total build".split()
)
KINDS = tuple(CUES)

_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_LOCAL_PART_PATTERN = rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++"
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]++"
_AT, _DOT = (rf" ?[\[({{](?i:{word})[\])}}] ?" for word in ("at", "dot"))
_OCTET_PATTERN = "(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
_DATE_PATTERN = r"^(?:(?:19|20)[0-9]{2}([./-])[0-9]{2}\1[0-9]{2}|[0-9]{2}([./-])[0-9]{2}\2(?:19|20))"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_not_null(value: Column) -> Column:
    return value.isNotNull()


def _is_card(value: Column) -> Column:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = extract_digits(value)
    terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(F.length(digits).between(13, 19), passes_luhn).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(9, 15)


def _is_ipv4(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")


def _is_ipv6(value: Column) -> Column:
    return value.contains("::") | (F.regexp_count(value, F.lit(":")) == 7)


def _is_ssn(value: Column) -> Column:
    return extract_digits(value).rlike("^(?!000|666|9)...(?!00)..(?!0000)")


def _is_iban(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    Moving the first four characters to the end and converting letters to numbers must give 1 mod 97.
    """

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.translate(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))), " ", ""
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


class CandidateGenerator(NamedTuple):
    kind: str
    # Cheap prefilter pattern: text that does not match it cannot contain a candidate.
    trigger: str
    pattern: str
    is_valid: Callable[[Column], Column]
    # Whether a valid match counts as PII regardless of the model score.
    certain: bool = False


CANDIDATE_GENERATORS = {
    "email": CandidateGenerator(
        "email",
        "@",
        rf"{_LOCAL_PART_PATTERN}@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++",
        _is_not_null,
        True,
    ),
    "ipv4": CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4, True
    ),
    "card": CandidateGenerator(
        "card", "[0-9]", "[0-9](?:[ -]?[0-9]){12,}+", _is_card, True
    ),
    "phone": CandidateGenerator(
        "phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, True
    ),
    "spelled_email": CandidateGenerator(
        "email",
        r"[\[({]",
        rf"{_LOCAL_PART_PATTERN}{_AT}{_DOMAIN_LABEL_PATTERN}(?:(?:\.|{_DOT}){_DOMAIN_LABEL_PATTERN})++",
        _is_not_null,
    ),
    "ipv6": CandidateGenerator(
        "ip",
        ":",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        _is_ipv6,
    ),
    "card_groups": CandidateGenerator(
        "card", "[0-9]", "(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])", _is_card
    ),
    "national_phone": CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]{2})(?:[ ./-]?[0-9]){5,13}+(?![0-9])",
        _is_phone,
    ),
    "ssn": CandidateGenerator(
        "ssn", "[0-9]", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])", _is_ssn
    ),
    "iban": CandidateGenerator(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        _is_iban,
    ),
}


def candidates(text: Column) -> Column:
    """Return all candidate spans in a text, each with ``kind``, ``certain`` and ``features``."""
    candidate_arrays = [
        _generate_candidates(text, generator)
        for generator in CANDIDATE_GENERATORS.values()
    ]
    triggers = "|".join(
        sorted({generator.trigger for generator in CANDIDATE_GENERATORS.values()})
    )
    all_candidates = F.when(
        text.rlike(triggers), F.flatten(F.array_compact(F.array(*candidate_arrays)))
    )
    return F.transform(F.coalesce(all_candidates, F.array()), _featurize_candidate)


def _generate_candidates(text: Column, generator: CandidateGenerator) -> Column:
    def build_candidate(match: Column) -> Column:
        return F.struct(
            *alias_columns(
                match=match,
                generator=F.lit(list(CANDIDATE_GENERATORS.values()).index(generator)),
                kind=F.lit(generator.kind),
                trusted=F.lit(generator.certain),
                valid=generator.is_valid(match["value"]),
                announced=_ends_with_cue(match["before"], CUES[generator.kind]),
            )
        )

    return F.transform(regex_matches(text, generator.pattern), build_candidate)


def _ends_with_cue(left_context: Column, cues: tuple[str, ...]) -> Column:
    """Return whether a cue appears shortly before the span, in the same sentence."""
    return left_context.rlike(
        rf"(?iU)\b(?:{'|'.join(cues)})\b(?: no| nr)?\.?[^.!?\n]*\z"
    )


def _featurize_candidate(proposal: Column) -> Column:
    match = proposal["match"]
    value = match["value"]
    left_context = match["before"]
    right_context = match["after"]
    features = [
        *[proposal["generator"] == index for index in range(len(CANDIDATE_GENERATORS))],
        # Format features.
        proposal["valid"],
        F.length(value),
        F.length(extract_digits(value)),
        value.rlike("^[3-6]"),
        value.rlike("^[(+0]"),
        value.contains("-"),
        value.rlike(_DATE_PATTERN),
        # Context features.
        proposal["announced"],
        _ends_with_cue(left_context, NEGATIVE_CUES),
        left_context.rlike(r"[\w/=#$]\z") | right_context.rlike(r"^[\w/]"),
    ]
    return F.struct(
        *alias_columns(
            kind=proposal["kind"],
            start=match["start"],
            end=match["end"],
            certain=proposal["trusted"] & proposal["valid"],
            features=F.array(*[feature.cast("double") for feature in features]),
        )
    )
