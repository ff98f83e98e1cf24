"""Tests for the corpus jobs' command-line interface."""

import pytest

from chattertape.llm import cli
from tests.llm.corpora import index_by_doc_id, write_corpus


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_job_writes_new_table_and_refuses_to_overwrite(spark, tmp_path):
    texts = {1: "one and the same text", 2: "One and  the same text", 3: None}
    documents = [(*row, None, None, None) for row in texts.items()]
    output = str(tmp_path / "prints")
    options = [
        "--data-dir",
        write_corpus(spark, tmp_path, documents=documents),
        "--output",
        output,
    ]
    cli.main(["document_fingerprints", *options])
    with pytest.raises(SystemExit, match="2"):
        cli.main(["license_scan", *options])
    actual = index_by_doc_id(spark.read.parquet(output))
    assert actual[1].fingerprint == actual[2].fingerprint != actual[3].fingerprint
