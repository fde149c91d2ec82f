"""Tests for parsing and cleaning. All malformed values are synthetic."""

import itertools
import math
import re

import pytest
from pyspark.sql.functions import col

from coppice.datasets import CONNECTIONS, VIEWING
from coppice.functions import parsing
from coppice.operators import cleaning
from coppice.operators.shaping import report_table
from coppice.sources.tables import read_table
from coppice.specs import FeatureSpec
from tests.compare import assert_same_rows, max_codegen_method_size, physical_plan

NUMBER_CASES = {
    "1.5": 1.5,
    " 2 ": 2.0,
    "\t3\r\n": 3.0,
    "+7": 7.0,
    ".5": 0.5,
    "3.": 3.0,
    "1E2": 100.0,
    "1.5d": 1.5,
    "2F": 2.0,
    "nAn": math.nan,
    "+inf": math.inf,
    " -INFINITY": -math.inf,
    "1e999": math.inf,
    **dict.fromkeys(
        [None, "", " ", "abc", "1,5", "1_000", "12 min", "１２", "1e", ".", " 1"]
    ),
}

FLAG_CASES = {
    **dict.fromkeys(["true", "TRUE", " t ", "Yes", "y", "1"], True),
    **dict.fromkeys(["false", "F", "no", "\tn", "0"], False),
    **dict.fromkeys([None, "", "1.0", "2", "on"]),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("parse", "cases"),
    [(parsing.parse_number, NUMBER_CASES), (parsing.parse_flag, FLAG_CASES)],
)
def test_parsing_is_lenient_regardless_of_ansi_mode(spark, ansi, parse, cases):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = report_table(session, [(text,) for text in cases], "text string")
    assert_same_rows(df.select("text", parse(col("text"))).collect(), cases.items())


CONTROL_CHARACTERS = ["\x00", "\x01", "\x1b", "\x7f"]


def test_parse_flag_accepts_exactly_the_supported_literals(spark):
    literals = dict.fromkeys("true t yes y 1".split(), True) | dict.fromkeys(
        "false f no n 0".split(), False
    )
    fragments = [
        "",
        " ",
        "\t",
        "\x0c",
        "\x1f",
        "\x85",
        "\xa0",
        "T",
        "rue",
        "Y",
        "es",
        "1",
        "0",
        "n",
        "O",
    ]
    fragments += CONTROL_CHARACTERS
    texts = {"".join(parts) for parts in itertools.product(fragments, repeat=3)}
    parsed_df = report_table(spark, zip(texts), "text string").withColumn(
        "flag", parsing.parse_flag(col("text"))
    )
    assert dict(parsed_df.collect()) == {
        text: literals.get(text.strip(" \t\x0c").lower()) for text in texts
    }


def test_parse_number_matches_reference_grammar(spark):
    def reference_parse(text):
        decimal_match = re.fullmatch(
            r"\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?)[df]?\s*",
            text,
            re.ASCII | re.IGNORECASE,
        )
        non_finite_match = re.fullmatch(
            r"\s*([+-]?inf(?:inity)?|nan)\s*", text, re.ASCII | re.IGNORECASE
        )
        return (
            float((decimal_match or non_finite_match)[1])
            if decimal_match or non_finite_match
            else None
        )

    fragments = [
        "",
        " ",
        "\x0b",
        "+",
        "-",
        "0",
        "950",
        ".",
        "e",
        "E",
        "d",
        "F",
        ",",
        "_",
        "iNf",
        "inity",
        "nan",
        "٣",
    ]
    fragments += CONTROL_CHARACTERS
    texts = {"".join(parts) for parts in itertools.product(fragments, repeat=4)}
    df = report_table(spark, [(text,) for text in texts], "text string")
    parsed_df = df.withColumn("number", parsing.parse_number(col("text"))).filter(
        "number IS NOT NULL"
    )
    assert_same_rows(
        parsed_df.collect(),
        [
            (text, reference_parse(text))
            for text in texts
            if reference_parse(text) is not None
        ],
    )


def test_clean_imputes_features_and_preserves_labels_and_infinities(spark):
    spec = FeatureSpec(
        ("on", "size", "kind", "label"), "label", categories=("kind",), flags=("on",)
    )
    raw_df = report_table(
        spark,
        [
            (1, None, None, None, None),
            (2, "1.0", "NaN", "", "a"),
            (3, " t ", "-inf", " X", ""),
        ],
        "id int, on string, size string, kind string, label string",
    )
    cleaned_df = cleaning.clean(raw_df, spec, keep=["id"])
    assert cleaned_df.columns == ["id", "size", "kind", "label", "on_num"]
    assert_same_rows(
        cleaned_df.collect(),
        [
            (1, 0.0, "unknown", None, 0.0),
            (2, 0.0, "", "a", 0.0),
            (3, -math.inf, " X", "", 1.0),
        ],
    )


def test_clean_matches_individual_steps_and_imputation_is_idempotent(
    spark, awkward_dir
):
    raw_df = read_table(spark, awkward_dir, "viewing_history").select(*VIEWING.columns)

    def fill_missing(df):
        return cleaning.fill_categories(
            cleaning.fill_numbers(df, VIEWING.numeric_features), VIEWING.categories
        )

    stepwise_df = fill_missing(
        cleaning.flags_to_indicators(cleaning.parse_columns(raw_df, VIEWING), VIEWING)
    )
    assert_same_rows(stepwise_df.collect(), cleaning.clean(raw_df, VIEWING).collect())
    assert_same_rows(fill_missing(stepwise_df).collect(), stepwise_df.collect())


def test_array_checks_distinguish_missing_values_from_infinities(spark):
    arrays = [[], [1.0], [None], [math.nan], [math.inf], [None, math.nan, -math.inf]]
    df = report_table(spark, [(values,) for values in arrays], "numbers array<double>")
    actual = df.select(
        parsing.has_missing(col("numbers")), parsing.has_infinity(col("numbers"))
    ).collect()
    assert actual == [
        (False, False),
        (False, False),
        (True, False),
        (True, False),
        (False, True),
        (True, True),
    ]


def test_clean_allows_column_pruning_and_does_not_shuffle(spark, small_dir):
    plan = physical_plan(
        cleaning.clean(read_table(spark, small_dir, "viewing_history"), VIEWING).select(
            "age"
        )
    )
    assert "ReadSchema: struct<age:string>" in plan
    assert "Exchange" not in plan


def test_codegen_for_42_columns_stays_below_jit_method_size_limit(spark, small_dir):
    cleaned_df = cleaning.clean(
        read_table(spark, small_dir, "connection_records"),
        CONNECTIONS,
        keep=["record_id"],
    )
    assert max_codegen_method_size(cleaned_df) < 8000
