import collections
import datetime as dt
import decimal
import glob
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.000001"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (dt.date, str, int, bool)) or v is None:
        return v
    return tuple(norm(x) for x in v)


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def write_faulty_feed(path: str) -> None:
    """A made-up hour-wide row of a faulty sensor: H01 and H02 have a digit more than decimal(14,5) allows, though they
    fit its bytes.  H01 is flagged invalid."""
    def hour(value: str) -> pa.Array:
        wide = pa.array([decimal.Decimal(value)], pa.decimal128(20, 5))
        return pa.Array.from_buffers(pa.decimal128(14, 5), 1, wide.buffers())
    row = {"ESTACION": pa.array([4], pa.int32()), "MAGNITUD": pa.array([8], pa.int32()), "PUNTO_MUESTREO": pa.array(["P"]),
           **{c: pa.array([v], pa.int32()) for c, v in (("ANO", 2024), ("MES", 5), ("DIA", 1))},
           **{f"H{h:02d}": hour("1000000001.36936" if h < 3 else "2") for h in range(1, 25)},
           **{f"V{h:02d}": pa.array(["N" if h == 1 else "V"]) for h in range(1, 25)},
           "landed_on": pa.array([dt.date(2024, 5, 2)])}
    pq.write_table(pa.table(row), path, store_decimal_as_integer=True)
