import pytest

from farelake.llm.cli import REPORTS, main
from farelake.llm.tables import read_documents


def test_writes_report_to_new_output_directory(spark, small_data, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--data",
            small_data,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/result")
    assert output_df.count() == read_documents(spark, small_data).count()


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and report.__doc__ in help_text
        for name, report in REPORTS.items()
    )
