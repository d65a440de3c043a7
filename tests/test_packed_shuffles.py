"""Test that readings are shuffled losslessly with strings packed into one column and join keys omitted."""

import re

import pytest

from cellcast.operators.matrices import TrainingFeatures
from cellcast.operators.reshape import pack_string_columns, unpack_string_columns
from cellcast.runtime import create_local_df
from cellcast.sources.tables import read_tagged
from tests.support import plan_of

# All values are synthetic, including the control characters and invalid UTF-8.
TEXTS = [
    None,
    b"",
    b" a ",
    "\N{SNOWMAN}".encode(),
    b"\x1e",
    b"\x1f",
    b"a\x1fb",
    b"\x00",
    b"\xc3",
    b"\xa9",
    b"\xff",
]


@pytest.mark.parametrize("columns", [[], ["a"], ["a", "b"]])
def test_packed_strings_round_trip_byte_for_byte(spark, columns):
    rows = [
        (row_id, *pair)
        for row_id, pair in enumerate((a, b) for a in TEXTS for b in TEXTS)
    ]
    strings_df = create_local_df(spark, rows, "id int, a binary, b binary").selectExpr(
        "id", "string(a) AS a", "string(b) AS b"
    )
    unpacked_df = unpack_string_columns(
        pack_string_columns(strings_df, columns).repartition(2), columns
    )
    assert (
        sorted(
            map(tuple, unpacked_df.selectExpr("id", "binary(a)", "binary(b)").collect())
        )
        == rows
    )


def test_shuffle_excludes_join_keys_and_unpacked_strings(spark, small_dir, request):
    tagged_df = read_tagged(spark, small_dir)
    features = TrainingFeatures.fit(tagged_df)
    request.getfixturevalue("as_if_large")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*row_index.*",
        plan_of(features.apply(tagged_df), "formatted"),
    )
    assert shuffle_inputs and not re.search(
        r"\b(_raw_)?(geohash|fold|weather|clock)#", "".join(shuffle_inputs)
    )
