"""Streaming ingestion of many small synthetic archives."""

from __future__ import annotations

from pathlib import Path

from tallyvolt import runs
from tallyvolt.sources.landing import LandingArea
from tallyvolt.storage.bucketed import BucketedTable
from tallyvolt.streaming.documents import ingest_landing_area
from tallyvolt.streaming.sink import StreamRun
from tests import samples


def test_micro_batch_does_not_launch_one_task_per_file(spark, tmp_path):
    landing = LandingArea(spark, str(tmp_path / "landing"))
    folder = Path(landing.folder(runs.LIST))
    folder.mkdir(parents=True)
    for key in range(1, 401):
        (folder / f"{key}.tar").write_bytes(
            samples.build_tar([(f"{key}.xml", samples.xml_with_value(key))])
        )
    table = BucketedTable(spark, str(tmp_path / "table"))
    run = StreamRun(str(tmp_path / "run"))
    query = ingest_landing_area(landing, table, str(tmp_path / "reports"), run)
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 200
    assert table.read().count() == 400
