"""Synthetic labelled sentences to bootstrap a PII model when no annotations are available yet.

Each sentence has a generated value after a positive cue, a negative cue, or no cue. No real
personal data is used. In a format template, ``#`` is any digit, ``*`` is a name, and ``??`` is the
pair of check digits that makes the checksum valid.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns
from loanbook.llm.pii_candidates import NEGATIVE_CUES, CUES, CANDIDATE_GENERATORS

# How strongly the context indicates PII.
_AGAINST, _NEUTRAL, _ANNOUNCED, _NEVER = range(4)


class _Format(NamedTuple):
    kind: str
    # Minimum context strength at which a value of this format is labelled as PII.
    needs: int
    shapes: tuple[str, ...]


_FORMATS = (
    _Format("email", _AGAINST, ("*.*@*.example", "*##@mail.*.example")),
    _Format("email", _AGAINST, ("* [at] * [dot] example", "*.*(at)*.example")),
    _Format(
        "ip", _NEUTRAL, ("1##.##.#.1##", "2001:db8:##::#a#", "fd##:#:##:#b:#:#:c#:###")
    ),
    _Format("ip", _NEVER, ("##.#.#9###.###", "1#:3#:2#", "9##.###.###.###")),
    _Format(
        "card",
        _NEUTRAL,
        ("4#############??", "5### #### #### ##??", "37## ###### ###??"),
    ),
    _Format("card", _NEUTRAL, ("4###.####.####.##??", "5###-####-####-##??")),
    _Format(
        "card",
        _ANNOUNCED,
        ("################", "#### #### #### ####", "##############"),
    ),
    _Format("card", _NEVER, ("978-#-##-######-#", "######################")),
    _Format(
        "phone", _NEUTRAL, ("+1 (###) 555-01##", "+4# ## #### ####", "(2##) 555-01##")
    ),
    _Format(
        "phone",
        _NEUTRAL,
        ("3##-555-01##", "8##-555-01##", "0# ## ## ## ##", "0## #### ####"),
    ),
    _Format("phone", _ANNOUNCED, ("##########", "555-01##", "2## ### ###", "########")),
    _Format(
        "phone",
        _NEVER,
        ("20##-0#-1#", "1#.0#.19##", "0#/2#/20##", "19##-20##", "+#.##"),
    ),
    _Format("phone", _NEVER, ("1# ### ###", "1####.##", "3#.######")),
    _Format("ssn", _NEUTRAL, ("1##-#1-###1", "5##-2#-1###")),
    _Format("ssn", _ANNOUNCED, ("4###1###1", "2## #1 ###1")),
    _Format(
        "iban", _NEUTRAL, ("DE?? #### #### #### #### ##", "GB??BANK##############")
    ),
    _Format("iban", _ANNOUNCED, ("FR## #### #### #### #### ###", "XQ################")),
)
_NAMES = ("alex", "kim", "robin", "sasha", "noor", "lee", "northwind", "acme")
_PREFIXES = (
    "",
    "As noted, ",
    "Please see the ",
    "It was late. ",
    "Hier steht ",
    "Voici\n",
)
_SEPARATORS = (" ", ": ", " number ", " is ", " no. ")
_SUFFIXES = ("", ".", ", thanks.", " and so on", "\nNext line")


def generate_seed_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate deterministic rows of ``text`` and PII ``spans`` (``kind``, ``start``, ``end``)."""

    def sample_element(choices: Column, *salts: Column | int) -> Column:
        row_hash = F.xxhash64("id", *[F.lit(salt) for salt in salts])
        return choices[F.pmod(row_hash, F.size(choices)).cast("int")]

    def sample_literal(choices: tuple, *salts: Column | int) -> Column:
        return sample_element(F.lit(list(choices)), *salts)

    def fill_placeholder(char: Column, index: Column) -> Column:
        filled = F.when(char == "#", sample_literal(tuple("0123456789"), 0, index))
        return filled.when(char == "*", sample_literal(_NAMES, 0, index)).otherwise(
            char
        )

    def has_valid_checksum(value: Column) -> Column:
        iban_check = F.when(
            F.col("kind") == "iban", CANDIDATE_GENERATORS["iban"].is_valid(value)
        )
        return iban_check.otherwise(CANDIDATE_GENERATORS["card"].is_valid(value))

    formats = [
        F.struct(*alias_columns({name: F.lit(value) for name, value in fields.items()}))
        for kind, min_context, templates in _FORMATS
        for fields in [
            dict(
                kind=kind,
                needs=min_context,
                shapes=list(templates),
                cues=list(CUES[kind]),
            )
        ]
    ]
    value, context = F.col("value"), F.col("context")
    completions = F.transform(
        F.sequence(F.lit(0), F.lit(99)),
        lambda check_digits: F.replace(
            value, F.lit("??"), F.lpad(check_digits.cast("string"), 2, "0")
        ),
    )
    cue = F.when(context == _ANNOUNCED, sample_element(F.col("cues"), 1))
    cue = cue.when(context == _AGAINST, sample_literal(NEGATIVE_CUES, 1))
    prefix = F.concat_ws(
        "", sample_literal(_PREFIXES, 2), F.concat(cue, sample_literal(_SEPARATORS, 3))
    )
    in_url_path = (context == _AGAINST) & sample_literal((True, False, False), 4)
    examples = (
        spark.range(count, numPartitions=2)
        .select("id", F.inline(F.array(sample_element(F.array(*formats), 5))))
        .withColumn(
            "context", sample_literal((_AGAINST, _NEUTRAL, _NEUTRAL, _ANNOUNCED), 6)
        )
        .withColumn("lead", F.when(in_url_path, "GET /items/").otherwise(prefix))
        .withColumn("shape", sample_element(F.col("shapes"), 7))
        .withColumn(
            "value",
            F.concat_ws("", F.transform(F.split("shape", ""), fill_placeholder)),
        )
        .withColumn(
            "value",
            F.when(
                value.contains("??"), F.filter(completions, has_valid_checksum)[0]
            ).otherwise(value),
        )
    )
    span = alias_columns(
        kind="kind", start=F.length("lead"), end=F.length("lead") + F.length(value)
    )
    return examples.select(
        F.concat("lead", value, sample_literal(_SUFFIXES, 8)).alias("text"),
        F.array_compact(
            F.array(F.when(context >= F.col("needs"), F.struct(*span)))
        ).alias("spans"),
    )
