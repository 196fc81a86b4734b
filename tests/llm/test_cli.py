import os

import pytest
from pyspark.errors import AnalysisException

from tillmart.llm.cli import JOBS, main
from tillmart.llm.queries import read_table
from tillmart.scratch import CHECKPOINT_DIR_KEY


def test_job_writes_output_cleans_up_intermediates_and_never_overwrites(
    spark, supplied, tmp_path
):
    target = str(tmp_path / "examples")
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    args = ["format-chats", "--tables", supplied, "--target", target]
    entries_before = set(os.listdir(checkpoint_dir))
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    replies = read_table(spark, supplied, "conversations").filter("role = 'assistant'")
    assert spark.read.parquet(target).count() == replies.count() > 0
    assert set(os.listdir(checkpoint_dir)) == entries_before


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())
