"""Integration tests for the file-based jobs. All input lines, including the corrupt ones, are synthetic."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr

from nearkin import cli
from nearkin.jobs import articles, loading, names
from nearkin.rules import NameRules
from nearkin.sources import lines, reports
from tests import brute
from tests.helpers import (
    assert_rows,
    collect_row_counts,
    list_data_files,
    create_df,
    read_text_lines,
    write_text,
)
from tests.samples import delivery, generate_story_articles, write_tables

ACCOUNT_LINES = [
    "007\tCoffee Shop",
    " a:b \tcoffeeshops\t",
    "007\tCoffee Shop",
    "x\ty\tz",
    "",
    "lonely",
]
ACCOUNT_LINES += [f"id{n}\tUser:{n}" for n in range(3)]
MAX_UINT64 = 2**64 - 1
FOLDERS = {
    "20160224": ["too old\t7\t20160302"],
    "20160225": [f"first\t{MAX_UINT64 - 1}\t20160225", "filed late\t007\t20150101"],
    "20160301": ["filed early\t6\t20160302\tmore\tfields", "no text\t0\t20160301"],
    "20160302": [
        f"a-b\t{MAX_UINT64}\t20160302",
        f"a-b\t{MAX_UINT64}\t20160302",
        "broken\t1.5\t20160302",
        "short\t5",
    ],
}


@pytest.fixture
def export(tmp_path):
    write_text(tmp_path / "export" / "part-0", ACCOUNT_LINES[:4])
    write_text(tmp_path / "export" / "part-1", ACCOUNT_LINES[4:], end="\r\n")
    return str(tmp_path / "export")


@pytest.fixture
def folders(tmp_path):
    for day, content in FOLDERS.items():
        write_text(tmp_path / "folders" / f"dt={day}" / "part-0", content)
    (tmp_path / "folders" / "dt=20160226").mkdir()
    return str(tmp_path / "folders")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs the CLI with the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


class TestNameJob:
    def test_publishes_pair_lines_and_one_report_file(self, run, export, output):
        run(
            "match-names",
            "--input",
            export,
            "--output",
            output,
            "--run-id",
            "r1",
            "--block-cap",
            3,
        )
        assert read_text_lines(output / "name_pairs" / "r1") == [
            "007\tcoffeeshop\ta:b\tcoffeeshops 1"
        ]
        (report_file,) = list_data_files(output / "oversized_blocks" / "r1")
        assert report_file.read_text() == "(3,use,id0:user:0 id1:user:1 id2:user:2)\n"

    def test_rerun_overwrites_only_its_own_output(self, spark, export, output):
        for run_id, cap in (("r1", 3), ("r2", 3), ("r2", 400)):
            names.run_name_job(
                spark, export, str(output), run_id, NameRules(block_cap=cap)
            )
        assert [
            len(read_text_lines(output / "name_pairs" / run_id))
            for run_id in ("r1", "r2")
        ] == [1, 4]
        assert [
            len(read_text_lines(output / "oversized_blocks" / run_id))
            for run_id in ("r1", "r2")
        ] == [1, 0]

    @pytest.mark.parametrize("run_id", ["", "..", "a/b", "_hidden"])
    def test_rejects_unsafe_run_id(self, spark, export, output, run_id):
        with pytest.raises(ValueError, match="must start with"):
            names.run_name_job(spark, export, str(output), run_id)

    def test_writes_top_blocks_to_one_file_in_rank_order(self, run, export, output):
        run("top-blocks", "--input", export, "--output", output, "--run-id", "r1")
        (ranking_file,) = list_data_files(output / "top_blocks" / "r1")
        assert ranking_file.read_text() == "(3,use)\n(2,cof)\n"


def test_report_lines_are_not_split_when_blocks_span_multiple_tasks(
    spark, configure, output
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    block_sizes = {"a,b": 2, "big": 900, "(北)": 3, "zzz": 300}
    members = [
        (key, f"id{n}", f"名:{n % 7})")
        for key, size in block_sizes.items()
        for n in range(size)
    ]
    members_df = create_df(
        spark, members, "block_key string, account_id string, name string"
    )
    summary_df = reports.write_block_report(members_df, str(output), "r1")
    (report_file,) = list_data_files(output / "r1")
    *report_lines, trailing_bytes = report_file.read_bytes().split(b"\n")
    assert trailing_bytes == b""
    for line, (_, key, size, n_bytes) in zip(
        report_lines, summary_df.orderBy("line_number").collect(), strict=True
    ):
        reported_members = re.fullmatch(
            rf"\({block_sizes[key]},{re.escape(key)},(.*)\)", line.decode()
        )[1].split(" ")
        assert sorted(reported_members) == sorted(
            f"{member[1]}:{member[2]}" for member in members if member[0] == key
        )
        assert (size, n_bytes) == (block_sizes[key], len(line))


def test_pair_lines_are_written_to_at_most_fifty_files(spark, configure, output):
    configure({"spark.sql.files.minPartitionNum": "60"})
    reports.write_lines(
        spark.range(0, 120, 1, 60), expr("string(id)"), str(output), "r1"
    )
    assert len(list_data_files(output / "r1")) <= 50
    assert len(read_text_lines(output)) == 120


class TestArticleJob:
    def test_window_uses_partition_date_and_run_day_uses_record_date(
        self, run, folders, output
    ):
        for _ in range(2):
            run(
                "match-articles",
                "--input",
                folders,
                "--output",
                output,
                "--run-day",
                "20160302",
                "--run-id",
                "r1",
            )
        assert read_text_lines(output / "dt=20160302" / "r1") == [
            f"a-b\t{MAX_UINT64}\t20160302\tfirst\t{MAX_UINT64 - 1}\t20160225",
            "filed early\t6\t20160302\tfiled late\t7\t20150101",
        ]

    def test_reads_only_partitions_in_window(self, spark, folders):
        input_files = articles.read_window(spark, folders, "2016-03-02").inputFiles()
        assert sorted(path.split("/")[-2] for path in input_files) == [
            "dt=20160225",
            "dt=20160301",
            "dt=20160302",
        ]

    def test_window_without_partitions_is_empty_but_missing_root_raises(
        self, spark, folders
    ):
        assert articles.pairs_of_day(spark, folders, "20200101").isEmpty()
        with pytest.raises(FileNotFoundError):
            articles.pairs_of_day(spark, f"{folders}-mistyped", "20160302")

    @pytest.mark.parametrize(
        "wrong", [("--run-day", "20160231"), ("--run-day", "20160302", "--bands", 0)]
    )
    def test_rejects_invalid_arguments_before_writing(
        self, run, folders, output, wrong
    ):
        with pytest.raises(SystemExit):
            run(
                "match-articles",
                "--input",
                folders,
                "--output",
                output,
                "--run-id",
                "r1",
                *wrong,
            )
        assert not output.exists()

    def test_check_window_prints_one_row_per_partition(self, run, folders, capsys):
        run("check-window", "--input", folders, "--run-day", "20160302")
        stdout = capsys.readouterr().out.replace(" ", "")
        assert "|2016-02-26|true|0|0|0|0|0|" in stdout
        assert "|2016-03-02|false|4|2|0|0|1|" in stdout


def test_catch_up_reprocesses_partially_written_day_and_skips_completed_days(
    spark, folders, output, monkeypatch
):
    original_pairs_of_day = articles.pairs_of_day

    def fail_on_last_day(spark, folder, day, rules):
        if day == date(2016, 3, 2):
            write_text(output / "run_day=2016-03-02" / "part-0.parquet", ["cut off"])
            raise InterruptedError
        return original_pairs_of_day(spark, folder, day, rules)

    def run_catch_up():
        return articles.catch_up(spark, folders, str(output), "20160229", "20160302")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(articles, "pairs_of_day", fail_on_last_day)
        run_catch_up()
    assert articles.read_catch_up_pairs(spark, str(output)).isEmpty()
    assert run_catch_up() == [date(2016, 3, 2)]
    assert run_catch_up() == []
    pairs_df = articles.read_catch_up_pairs(spark, str(output))
    assert collect_row_counts(pairs_df.drop("run_day")) == collect_row_counts(
        original_pairs_of_day(spark, folders, "20160302")
    )


def test_backfill_overwrites_partitions_in_range_even_if_they_become_empty(
    spark, output
):
    original_articles = generate_story_articles(seed=3, n_stories=60)
    start_date = date(2024, 2, 24)
    end_date = date(2024, 2, 28)
    corrected_articles = [
        article
        for article in original_articles
        if article[2] != start_date + timedelta(1) and article[0] > "u005"
    ]
    articles.backfill(
        create_df(spark, map(delivery, original_articles), "fingerprints"), str(output)
    )
    pairs_df = articles.backfill(
        create_df(spark, map(delivery, corrected_articles), "fingerprints"),
        str(output),
        start_date,
        end_date,
    )
    assert any(
        pair[2] == start_date + timedelta(1)
        for pair in brute.article_pairs(original_articles)
    )
    unchanged_pairs = [
        pair
        for pair in brute.article_pairs(original_articles)
        if not start_date <= pair[2] <= end_date
    ]
    assert_rows(
        pairs_df,
        unchanged_pairs
        + [
            pair
            for pair in brute.article_pairs(corrected_articles)
            if start_date <= pair[2] <= end_date
        ],
    )


def test_cli_publishes_named_query(spark, run, tmp_path, output):
    input_dir = write_tables(
        tmp_path, {"accounts": [("a", "Tea House"), ("b", "teahouses")]}
    )
    run("query", "--input", input_dir, "--output", output, "--name", "name_blocks")
    assert_rows(spark.read.parquet(f"{output}/name_blocks"), [("tea", 2)])


class TestLoading:
    def test_loads_valid_account_lines_and_quarantines_invalid_lines(
        self, spark, run, export, output, tmp_path
    ):
        write_text(tmp_path / "export" / "part-2", ["id\tstray\rreturn"])
        run("load-accounts", "--input", export, "--output", output)
        users = [(f"id{n}", f"User:{n}") for n in range(3)]
        assert_rows(
            spark.read.parquet(f"{output}/accounts"),
            [("007", "Coffee Shop")] * 2 + [("a:b", "coffeeshops"), *users],
        )
        expected_rejected = [
            ("x\ty\tz", "extra_fields"),
            ("", "blank"),
            ("lonely", "one_field"),
            ("id\tstray\rreturn", "line_break"),
        ]
        assert_rows(
            spark.read.parquet(f"{output}/rejected_account_lines"), expected_rejected
        )

    def test_does_not_overwrite_directory_not_written_by_library(self, run, tmp_path):
        write_text(tmp_path / "accounts" / "part-0", ACCOUNT_LINES)
        with pytest.raises(FileExistsError, match="did not write"):
            run("load-accounts", "--input", tmp_path / "accounts", "--output", tmp_path)
        assert read_text_lines(tmp_path / "accounts") == sorted(ACCOUNT_LINES)

    def test_fingerprints_are_partitioned_by_record_date(
        self, spark, run, folders, output
    ):
        run("load-fingerprints", "--input", folders, "--output", output)
        assert_rows(
            spark.read.parquet(f"{output}/fingerprints/dt=2015-01-01"),
            [("filed late", 7, "20160225")],
        )
        rejected_df = spark.read.parquet(f"{output}/rejected_fingerprint_lines").select(
            "status"
        )
        assert_rows(rejected_df, [("no_hash",), ("bad_hash",), ("malformed",)])

    def test_strict_load_publishes_nothing_if_a_line_is_corrupt(
        self, spark, folders, output
    ):
        with pytest.raises(loading.CorruptLinesError, match="bad_hash"):
            loading.load_fingerprint_lines(
                lines.read_daily_folders(spark, folders), str(output), strict=True
            )
        assert not output.exists()
        clean_lines_df = lines.read_daily_folders(spark, folders, [date(2016, 3, 1)])
        assert (
            loading.load_fingerprint_lines(
                clean_lines_df, str(output), strict=True
            ).count()
            == 2
        )
