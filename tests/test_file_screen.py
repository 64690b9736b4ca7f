"""Screening of source files given as bytes, with texts made up for the test."""

from loadscope.plans import source_jobs


def test_byte_order_marks_decide(spark, scratch):
    update = "select 1\r\nUPDATE é set a = 1"  # needs a letter a to z after the keyword
    changing, reading = "x\nupdate Orders set a = 'é'", "select 'update' \n from t"
    files = {"src/a.sql": changing.encode(), "src/b.sql": b"\xef\xbb\xbf" + reading.encode(),
             "src/c.sql": b"\xff\xfe" + changing.encode("utf-16-le"), "src/d.sql": b"\xfe\xff" + reading.encode("utf-16-be"),
             "src/usp_rpt_e.sql": b"", "src/f.sql": update.encode(), "src/g.sql": None}
    rows = spark.createDataFrame([(p, None if c is None else bytearray(c)) for p, c in files.items()], "path string, content binary")
    got = {r["path"]: (r["encoding"], r["has_dml"], r["excluded"]) for r in source_jobs.screen_files(rows, scratch + "/names").collect()}
    assert got == {"src/a.sql": ("utf-8", True, False), "src/b.sql": ("utf-8", False, False),
                   "src/c.sql": ("utf-16le", True, False), "src/d.sql": ("utf-16be", False, False),
                   "src/usp_rpt_e.sql": ("utf-8", False, True), "src/f.sql": ("utf-8", False, False),
                   "src/g.sql": ("utf-8", False, False)}
    assert sorted(r[0] for r in spark.read.text(scratch + "/names").collect()) == ["b", "d", "f", "g"]
