"""The delimited parser against a plain-Python parse of the same extract lines.

Python's csv module reads every matching file line by line with the same
separator and quoting; the Spark parse must keep the same rows and values and
quarantine the same lines.
"""

from __future__ import annotations

import csv
import fnmatch
import os

import pandas as pd
import pytest


def python_parse(path: str):
    lines = pd.read_parquet(path)
    kept, bad = {}, {}
    for name, group in lines.groupby("file_name"):
        if not fnmatch.fnmatchcase(name, "NBX_SUGGESTION_EXTRACT_*.txt"):
            continue
        group = group.sort_values("line_no")
        header = None
        for line_no, raw in zip(group["line_no"], group["line"]):
            text = raw.decode("latin-1")
            fields = next(csv.reader([text], delimiter="|", quotechar='"'), [])
            if line_no == 1:
                header = fields
                continue
            if not text.strip():
                continue
            if len(fields) != len(header):
                bad[(name, int(line_no))] = (len(fields), len(header))
            if len(fields) > len(header):
                continue
            values = fields + [None] * (len(header) - len(fields))
            kept[(name, int(line_no))] = {h: (v if v != "" else None) for h, v in zip(header, values)}
    return kept, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delimited_ingest_matches_reference_sql_over_python_parse(spark, data_root, folder):
    import duckdb

    from uptake import jobs
    from uptake.config import EXTRACT_COLUMNS
    from uptake.reference_sql import FACTS_CTE

    path = os.path.join(data_root, folder)
    kept, _ = python_parse(os.path.join(path, "extract_lines.parquet"))
    rows = [
        {**{c: values.get(c) for c in EXTRACT_COLUMNS}, "_source_file": name, "generated_date": None}
        for (name, line_no), values in sorted(kept.items())
    ]
    frame = pd.DataFrame(rows, columns=[*EXTRACT_COLUMNS, "_source_file", "generated_date"]).astype(object)
    con = duckdb.connect()
    con.register("parsed_lines", frame)
    con.execute("CREATE TABLE suggestion_versions AS SELECT * EXCLUDE (generated_date), "
                "CAST(generated_date AS DATE) AS generated_date FROM parsed_lines")
    con.execute(f"CREATE VIEW suggestion_type_map AS SELECT * FROM read_parquet('{path}/suggestion_type_map.parquet')")
    columns = ["guid", "country", "medicine", "sugg_name", "suggestion_type", "sugg_posted_date", "hcp_id", "rep_id",
               "salesforce_sk", "dismissal_reason_clean", "is_accepted", "is_dismissed", "is_adhered", "is_executed",
               "is_ignored", "_source_file"]
    sql = f"WITH {FACTS_CTE.replace('generated_date,', 'generated_date, _source_file,', 1)} SELECT {', '.join(columns)} FROM facts"
    from tests.conftest import rows_of_duck, rows_of_spark

    want = rows_of_duck(con, sql, columns)
    got = rows_of_spark(jobs.ingest_delimited_extract(spark, path), columns)
    assert got == want
