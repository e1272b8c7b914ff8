"""Change capture against a brute-force maximum, over random batch splits."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from agrolake.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from agrolake.session import new_work_dir
from agrolake.streaming import events

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)

event = st.tuples(
    st.integers(0, 3),                     # record number
    st.one_of(st.none(), st.integers(0, 4)),  # version (load time offset), sometimes missing
    st.one_of(st.none(), st.integers(0, 3)),  # modal price, sometimes missing
)


def _row(rec, seq, modal):
    load = None if seq is None else BASE + timedelta(hours=seq)
    return (1.0, BASE, "M", 9.0, 1.0, None if modal is None else float(modal), "O", "G", "P",
            rec, "S", "V", load)


def _brute_force(rows):
    best = {}
    for r in rows:
        if r[1] is None or r[9] is None or r[12] is None:
            continue
        key = (r[1], r[9])
        rank = (r[12], -1 if r[5] is None else r[5])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted((k[1], v[1][12], v[1][5]) for k, v in best.items())


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=12), st.lists(st.integers(1, 4), min_size=1,
                                                          max_size=4))
def test_target_ignores_batch_order_and_boundaries(spark, evs, cuts):
    rows = [_row(*e) for e in evs]
    root = new_work_dir(spark, "cdc-property")
    run = events.apply_changes_batch(f"{root}/current", f"{root}/rejects")
    start, batch_id = 0, 0
    for size in cuts * 4:
        chunk = rows[start:start + size]
        if not chunk:
            break
        run(spark.createDataFrame(chunk, EVENT_SCHEMA), batch_id)
        start, batch_id = start + size, batch_id + 1
    if start < len(rows):
        run(spark.createDataFrame(rows[start:], EVENT_SCHEMA), batch_id)
    # Replay the whole input once more: nothing may change.
    run(spark.createDataFrame(rows, EVENT_SCHEMA), batch_id + 1)
    got = sorted((r.row_id, r.source_stream_load_datetime.astimezone(timezone.utc),
                  r.modal_price) for r in events.read_target(spark, f"{root}/current")
                 .select(*EVENT_COLUMNS).collect())
    assert got == [(rec, seq, modal) for rec, seq, modal in _brute_force(rows)]
