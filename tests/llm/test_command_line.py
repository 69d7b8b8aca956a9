import pytest

from groundswell.llm import __main__ as command_line
from tests.llm import corpora
from tests.support.compare import assert_same_rows


def test_writes_query_result_and_refuses_to_overwrite(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda *_: spark)
    data_dir = corpora.write_tables(
        tmp_path, documents=[{"doc_id": 1, "text": "Hello world"}, {"doc_id": 2}]
    )
    output = str(tmp_path / "counts")

    command_line.main(["token_counts", data_dir, output])
    with pytest.raises(SystemExit):
        command_line.main(["source_mix", data_dir, output])
    assert_same_rows(spark.read.parquet(output), [(1, 11, 2, False), (2, 0, 0, False)])
