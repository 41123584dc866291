"""The command line, run in-process on the test session."""

import tempfile

from tracecost.cli import main


def test_query_writes_rows_and_stages_and_refresh_run(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="tracecost-cli-")
    assert main(["query", "cost_summary", folder, "--output", f"{out}/summary"], spark) == 0
    assert spark.read.parquet(f"{out}/summary").count() == 1
    assert main(["--warehouse", f"{out}/warehouse", "refresh", folder], spark) == 0
    printed = capsys.readouterr().out
    assert printed.count("succeeded") == 3
    assert main(["merge", f"{folder}/session_landing.parquet", folder], spark) == 0
    assert "inserted" in capsys.readouterr().out
    spark.conf.unset("spark.tracecost.warehouse")
    assert main(["stages", folder, f"{out}/stages"], spark) == 0
    assert spark.read.parquet(f"{out}/stages/final").count() > 0


def test_ingest_command_appends_only_new_files(spark, capsys):
    from factories import session, sessions_df, span

    root = tempfile.mkdtemp(prefix="tracecost-cli-ingest-")
    sessions_df(spark, [session("a", [span("a0")]), session("b", None)]).write.parquet(f"{root}/landing/f1")
    assert main(["ingest", f"{root}/landing/*", f"{root}/table"], spark) == 0
    assert "ingested 2 rows" in capsys.readouterr().out
    assert main(["ingest", f"{root}/landing/*", f"{root}/table"], spark) == 0
    assert "ingested 0 rows" in capsys.readouterr().out
    sessions_df(spark, [session("c", [span("c0")])]).write.parquet(f"{root}/landing/f2")
    assert main(["ingest", f"{root}/landing/*", f"{root}/table"], spark) == 0
    assert "ingested 1 rows" in capsys.readouterr().out
