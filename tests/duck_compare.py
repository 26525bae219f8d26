"""Run reference SQL and compare rows."""

import duckdb

TABLES = ["access_raw", "tsv_access", "clean_access", "ip_ranges", "pub_video_visits",
          "pub_video_traffic", "pub_city_top", "client_flags"]


def duck_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()


def norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)
