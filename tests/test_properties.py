"""Property checks on generated snapshots: positional diffs against a plain-Python reading."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from foodseg.operators.ordinal import differs, pair_by_position, with_row_num

labels = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=7)), max_size=40)


def _python_diff(old, new):
    out = []
    for i in range(max(len(old), len(new))):
        was = old[i] if i < len(old) else None
        now = new[i] if i < len(new) else None
        if was is None or now is None or was != now:
            out.append((i, was, now))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=labels, new=labels, parts=st.integers(min_value=1, max_value=5), gap=st.integers(min_value=1, max_value=9))
def test_positional_diff_matches_definition(spark, old, new, parts, gap):
    def frame(values, offset):
        rows = [(offset + gap * i, v) for i, v in enumerate(values)]
        return spark.createDataFrame(rows, "pos BIGINT, prediction INT").repartition(parts)

    a = with_row_num(frame(old, 3), ["pos"])
    b = with_row_num(frame(new, 11), ["pos"])
    got = pair_by_position(a, b).filter(differs("prediction_was", "prediction_now"))
    rows = sorted(tuple(r) for r in got.select("row_num", "prediction_was", "prediction_now").collect())
    assert rows == _python_diff(old, new)
