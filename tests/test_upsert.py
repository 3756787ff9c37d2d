"""Test that a meter reading upsert deduplicates versions in the same shuffle that partitions the rows for writing."""

from tests.support import make_df, half_hours, collect_sorted, work_done
from windsift import Settings
from windsift.jobs.ingest import CurrentReadings


def test_upsert_shuffles_existing_and_incoming_readings_once(spark, tmp_path):
    current_readings = CurrentReadings(spark, str(tmp_path), Settings())
    keys = [(gen_id, time) for gen_id in range(30) for time in half_hours(96)]

    def upsert_readings(seq, gen_mw):
        current_readings.merge(
            make_df(
                spark,
                "meter_readings",
                [(gen_id, str(time), gen_mw, seq, time) for gen_id, time in keys],
            )
        )

    upsert_readings(2, None)
    with work_done(spark) as metrics:
        upsert_readings(1, 4.0)
    assert collect_sorted(current_readings.table.read()) == [
        (gen_id, time, None, 2, time) for gen_id, time in keys
    ]
    assert 0 < metrics["rows"] < 2.2 * len(keys)
