"""Rating codes and report identities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmarts import config
from eventmarts.functions.text import col_of, strip


def rating_code(tor_f_scale: Column | str) -> Column:
    """Reduce raw rating text to F0–F5, EF0–EF5 or 'Unknown'.

    The text is upper-cased and trimmed of surrounding spaces; 'EFU', 'EF',
    'F6', empty and NULL all become 'Unknown'.
    """
    code = F.trim(F.upper(col_of(tor_f_scale)))
    return F.when(code.isin(*config.RATING_CODES), code).otherwise(F.lit(config.UNKNOWN_RATING))


def report_id(*fields: Column | str, prefix: str = config.REPORT_ID_PREFIX) -> Column:
    """Content-hash identity of a preliminary report line.

    The prefix followed by the first 16 hex digits of the SHA-1 of the
    stripped raw fields joined with '|', NULL counting as empty. Hashing the
    raw text means a respelled time or an amended remark is a new report,
    while a changed source, magnitude or qualifier is not.
    """
    names = fields or config.REPORT_IDENTITY_FIELDS
    parts = [F.coalesce(strip(col_of(f)), F.lit("")) for f in names]
    return F.concat(F.lit(prefix), F.substring(F.sha1(F.concat_ws("|", *parts)), 1, 16))
