import csv
import io

import pyarrow.parquet as pq


def extract_rows(tables_dir):
    """Data rows of every stored extract, parsed with Python's csv module."""
    files = pq.read_table(f"{tables_dir}/extract_files.parquet").to_pylist()
    out = []
    for f in files:
        reader = csv.reader(io.StringIO(f["body"], newline=""))
        header = next(reader)
        for rec in reader:
            if not rec:
                continue
            row = dict(zip(header[1:], [None if v == "" else v for v in rec[1:]]))
            out.append(row)
    return out


def test_columns_are_found_by_each_extracts_own_header(spark, scratch):
    from sourcetags.sources.extracts import read_extracts

    # Invented extracts: declared order, another order with an unknown column, a missing column, no rows, null.
    bodies = [
        ',data_id,event_date,region,country,event_type,sub_event_type,source,notes\n0,1,2020-01-02,R,C,E,S,"A; B","x, ""y""\nz"\n',
        'notes,extra,data_id,"source",country,event_date,region,event_type,sub_event_type\n"x, ""y""\nz",?,1,A; B,C,2020-01-02,R,E,S\n',
        ",data_id,source\r\n0,7,D\r\n", ",data_id\n", "", None,
    ]
    got = [tuple(r) for r in read_extracts(spark.createDataFrame([(b,) for b in bodies], "body string"), f"{scratch}/files").collect()]
    assert len(got) == 3
    full = [r for r in got if r[0] == 1]
    assert len(full) == 2 and full[0] == full[1] and full[0][6:] == ("A; B", 'x, "y"\nz')
    assert [r for r in got if r[0] == 7] == [(7, None, None, None, None, None, "D", None)]
