"""Test that readings are shuffled before parsing adds derived columns when lookups are too large to broadcast."""

import re

import pytest

from cellcast.operators.matrices import ForecastFeatures, TrainingFeatures
from cellcast.sources.tables import read_tagged
from tests.support import plan_of


@pytest.mark.parametrize("kind", [TrainingFeatures, ForecastFeatures])
def test_shuffle_excludes_derived_columns(spark, small_dir, request, kind):
    tagged_df = read_tagged(spark, small_dir)
    features = kind.fit(tagged_df)
    request.getfixturevalue("as_if_large")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput .*row_index.*",
        plan_of(features.apply(tagged_df), "formatted"),
    )
    assert shuffle_inputs and not re.search(
        "hour_sin|geo_lat|is_peak_hour", "".join(shuffle_inputs)
    )
