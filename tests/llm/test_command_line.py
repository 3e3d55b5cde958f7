import pandas as pd

from rakewell.llm import __main__ as command_line


def test_writes_output_to_directory_named_after_query(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["source_mix", "--data-dir", small.folder, "--output", str(tmp_path)]
    )
    assert len(pd.read_parquet(tmp_path / "source_mix")) == len(
        pd.read_parquet(small.path("documents"))
    )
