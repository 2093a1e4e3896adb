"""Tests for plain text file sources and byte order mark (BOM) handling."""

import pytest

from tests.building import lines, collect_sorted
from thermolake import settings
from thermolake.folders import Folder
from thermolake.streaming import aggregates, files, windows

BOM_PREFIXED_ID = "\ufeffs1"


def test_each_file_in_watched_directory_is_processed_once(
    deploy, configure, crash_after_publishing
):
    configure(settings.BYTES_PER_BATCH_KEY, 1)
    configure("spark.sql.files.maxPartitionBytes", 8)
    job = deploy(files.WatchTextFolder)
    for name in ("one 100%.txt", "its twin.txt"):
        (job.source / name).write_text(
            f"{BOM_PREFIXED_ID}\t9\t1\ns1\t5\t2\ns1\t3\t4\n", encoding="utf-8"
        )
    job.run()
    (job.source / "later.txt").write_text("s1\t4\t8\ns1\tsoon\t1")
    crash_after_publishing.update({"archive", "summaries"})
    job.job().run(restarts=2, pause_s=0)
    job.run()

    assert job.job().sinks["archive"].batches() == [0, 1, 2]
    assert collect_sorted(job.job().report()) == [
        ("s1", 5, 3, 4.0, 5, 5),
        (BOM_PREFIXED_ID, 2, 2, 1.0, 9, 2),
    ]
    quarantined = job.read("quarantine", "right(file_name, 9)", "line", "status")
    assert quarantined == [("later.txt", "s1\tsoon\t1", "bad_timestamp")]


def test_small_files_are_coalesced_into_fewer_tasks(spark, deploy, monkeypatch):
    sc = spark.sparkContext
    queries = []
    original_start = files.WatchTextFolder.start
    file_count = 40 * sc.defaultParallelism

    def start_spy(job, **trigger):
        queries.append(original_start(job, **trigger))
        return queries[-1]

    monkeypatch.setattr(files.WatchTextFolder, "start", start_spy)
    job = deploy(files.WatchTextFolder)
    for index in range(file_count):
        (job.source / f"{index}.txt").write_text("s1\t1\t2\n")
    job.run()

    assert collect_sorted(job.job().report()) == [
        ("s1", file_count, file_count, 2.0, 1, file_count)
    ]
    tracker = sc.statusTracker()
    job_infos = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(str(queries[0].runId))
    )
    stages = [
        tracker.getStageInfo(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 2 * sc.defaultParallelism


def test_run_leaves_session_config_unchanged(spark, deploy, configure):
    configure(settings.FILE_OPEN_COST_KEY, 1000)
    deploy(files.WatchTextFolder).run()
    assert spark.conf.get(settings.FILE_OPEN_COST_KEY) == "1000"
    assert spark.conf.get(settings.LISTING_PARALLELISM_KEY, None) is None


def test_driver_opens_only_files_that_may_have_a_bom(deploy, monkeypatch):
    opened_files = set()
    original_first_bytes = Folder.first_bytes

    def first_bytes_spy(file, count):
        opened_files.add(file.path.rpartition("/")[2])
        return original_first_bytes(file, count)

    monkeypatch.setattr(Folder, "first_bytes", first_bytes_spy)
    job = deploy(files.WatchTextFolder)
    contents = {
        "plain": "é\t1\t2\n" * 3,
        "marked": f"{BOM_PREFIXED_ID}\t1\t2",
        "crlf": "é\t1\t2\r\n" * 3,
    }
    for name, text in contents.items():
        (job.source / name).write_bytes(text.encode())
    job.run()

    assert collect_sorted(job.job().report()) == [
        ("é", 6, 2, 2.0, 1, 6),
        (BOM_PREFIXED_ID, 1, 1, 2.0, 1, 1),
    ]
    assert opened_files == {"marked", "crlf"}


def test_order_independent_job_accepts_text_files(deploy):
    job = deploy(aggregates.AverageTemperatures, plain_text=True)
    for index, text in enumerate(["a\t1\t1\n", "a\t2\t4\n\n"]):
        (job.source / f"{index}.txt").write_text(text)
        job.run()
    assert job.read("averages") == [("a", 2.5)]


@pytest.mark.parametrize(
    "job_class", [windows.TumblingStats, aggregates.LatestIntoHash]
)
def test_order_dependent_job_rejects_text_files(deploy, job_class):
    with pytest.raises(ValueError, match="plain text"):
        deploy(job_class, plain_text=True).job()


def test_text_export_preserves_bom_prefixed_id_in_first_line(deploy):
    job = deploy(files.ExportText)
    job.run(lines(1, (BOM_PREFIXED_ID, 1, 2), (BOM_PREFIXED_ID, 3, 4)))
    assert job.read("tsv") == [
        (f"{BOM_PREFIXED_ID}\t1\t2.0",),
        (f"{BOM_PREFIXED_ID}\t3\t4.0",),
    ]


def test_delimited_export_preserves_bom_prefixed_id_in_first_record(deploy):
    job = deploy(files.ExportTemperatures, delimiter="|")
    job.run(lines(1, (BOM_PREFIXED_ID, 1, 2), ("a|b", 3, 4)))
    assert job.read("temperatures") == [("a|b", 4.0), (BOM_PREFIXED_ID, 2.0)]
