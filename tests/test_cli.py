"""The command line: importing a delivered file prints the three reports."""

import os

from regspark.__main__ import main
from tests.test_ingest import GOLDEN


def test_import_prints_reports(spark, scratch, capsys):
    path = os.path.join(scratch, "registry.csv")
    with open(path, "wb") as fh:
        fh.write(GOLDEN.replace("\n", "\r\n").encode("cp1251"))
    main(["import", os.path.join(scratch, "warehouse"), path])
    out = capsys.readouterr().out
    assert "|average  |1   |NULL" in out and "2.17" in out
    assert '"Москва и Московская область"|5.0' in out
    main(["reports", os.path.join(scratch, "warehouse")])
    assert '"Республика Татарстан"       |4.0' in capsys.readouterr().out


def test_list_names_jobs(capsys):
    main(["list"])
    assert "top_k_groups" in capsys.readouterr().out
