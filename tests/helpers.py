import datetime
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted(v.items(), key=lambda kv: str(kv[0])))
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)
