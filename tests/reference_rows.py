"""Rows of the reference SQL over a folder of source tables."""

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("sh_sales", "sh_channels", "sh_products", "sh_customers", "sh_times", "api_pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()
