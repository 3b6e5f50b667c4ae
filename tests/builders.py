"""Small typed DataFrames for tests; unspecified columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dockyard import schemas

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)


def rows_df(spark, table: str, rows: list[dict]):
    schema = schemas.TABLES[table]
    names = [f.name for f in schema.fields]
    data = []
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
        data.append(tuple(_coerce(r.get(n), schema[n].dataType) for n in names))
    return spark.createDataFrame(data, schema)


def _coerce(v, dtype):
    if v is None:
        return None
    if dtype == schemas.QTY and not isinstance(v, Decimal):
        return Decimal(str(v))
    return v


def line(id, qty, revised=0, reference="R1", waybill="W1", pn="P1", status="I", **kw):
    return dict(id=id, reference=reference, waybill=waybill, pn=pn, qty=qty, revised_qty=revised,
                status=status, created_at=kw.pop("created_at", T0), **kw)


def scan(seq, line_id, qty, reference="R1", waybill="W1", pn="P1", **kw):
    return dict(seq=seq, line_id=line_id, reference=reference, waybill=waybill, pn=pn, qty=qty,
                volume=kw.pop("volume", 1), sent_at=kw.pop("sent_at", T0), **kw)
