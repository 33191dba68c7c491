"""Column lists and declared schemas of every table the warehouse reads or writes.

Raw export and mention fields stay strings until the single typing step, so codes
such as ``010`` keep their leading zeros. Spellings (``envtclscd``, ``newsource``,
``evntname`` ...) are the warehouse's own column names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 positional fields of an event export line, in file order.
EVENT_FIELDS = [
    "globaleventid", "day", "month", "year", "fractiondate",
    "actor1code", "actorname", "cntrycd", "actor1knowngroupcode", "actor1ethniccode",
    "relcd", "actor1religion2code", "actcd", "actor1type2code", "actor1type3code",
    "actor2code", "actor2name", "actor2countrycode", "actor2knowngroupcode", "actor2ethniccode",
    "actor2religion1code", "actor2religion2code", "actor2type1code", "actor2type2code", "actor2type3code",
    "isrootevent", "evntcd", "eventbasecode", "eventrootcode", "quadclass",
    "goldsteinscale", "nummentions", "numsources", "numarticles",
]

# The 6 positional fields of a mention line; tbrmved1..3 are carried but unused.
MENTION_FIELDS = ["globaleventid", "tbrmved1", "tbrmved2", "tbrmved3", "newsource", "evntname"]

SOURCE_FILE = "source_file"
BATCH_DATE = "batch_date"

# Code lookups: natural key first is not guaranteed, so each lookup names its key.
EVENT_CLASS_FIELDS = [
    "envtclscd", "envtclsdesc", "evntypcd", "evnttypdesc",
    "evntsubtypcd", "evntsubtypdesc", "evntcd", "evntdesc",
]
ACTOR_CLASS_FIELDS = ["actcd", "actdesc", "acttypcd", "acttypdesc"]
LOCATION_FIELDS = ["cntrycd", "continent", "region", "cntry"]
CATEGORY_FIELDS = ["relcd", "reldesc", "relcat"]

# The 13 event and mention fields carried into staging (filled with UNKWN when null).
CARRIED_FIELDS = [
    "globaleventid", "day", "month", "year", "evntname", "evntcd", "actcd",
    "actorname", "newsource", "cntrycd", "relcd", "goldsteinscale", "nummentions",
]

# Staging column order: the four lookup keys, the carried fields, then lookup attributes
# in join order (event class, actor class, location, category).
STAGING_FIELDS = [
    "relcd", "cntrycd", "actcd", "evntcd", "globaleventid", "day", "month", "year",
    "evntname", "actorname", "newsource", "goldsteinscale", "nummentions",
    "envtclscd", "envtclsdesc", "evntypcd", "evnttypdesc", "evntsubtypcd", "evntsubtypdesc",
    "evntdesc", "actdesc", "acttypcd", "acttypdesc", "continent", "region", "cntry",
    "reldesc", "relcat",
]

STAGED_FACT_FIELDS = [
    "globaleventid", "event_date", "actcd", "evntcd", "cntrycd", "relcd", "evntname",
    "actorname", "goldstein_scale", "num_mentions", "evnt_cnt",
]

FACT_FIELDS = [
    "globaleventid", "date_key", "actor_key", "evntcls_key", "evntloc_key", "evntcat_key",
    "evntname", "actorname", "goldstein_scale", "num_mentions", "evnt_cnt",
]

CALENDAR_FIELDS = [
    "datekey", "date", "dayofweekname", "dayofweek", "dayofmonth", "dayofyear",
    "calendarweek", "calendarmonthname", "calendarmonth", "calendaryear", "lastdayinmonth",
]

GOLDSTEIN_TYPE = T.DecimalType(3, 1)


def strings(names: list[str]) -> T.StructType:
    """A schema of nullable string fields, in the given order."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


EVENT_SCHEMA = strings(EVENT_FIELDS)
MENTION_SCHEMA = strings(MENTION_FIELDS)
STAGING_SCHEMA = strings(STAGING_FIELDS)
EVENT_CLASS_SCHEMA = strings(EVENT_CLASS_FIELDS)
ACTOR_CLASS_SCHEMA = strings(ACTOR_CLASS_FIELDS)
LOCATION_SCHEMA = strings(LOCATION_FIELDS)
CATEGORY_SCHEMA = strings(CATEGORY_FIELDS)

STAGED_FACT_SCHEMA = T.StructType([
    T.StructField("globaleventid", T.IntegerType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("actcd", T.StringType()),
    T.StructField("evntcd", T.StringType()),
    T.StructField("cntrycd", T.StringType()),
    T.StructField("relcd", T.StringType()),
    T.StructField("evntname", T.StringType()),
    T.StructField("actorname", T.StringType()),
    T.StructField("goldstein_scale", GOLDSTEIN_TYPE),
    T.StructField("num_mentions", T.IntegerType()),
    T.StructField("evnt_cnt", T.IntegerType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("globaleventid", T.IntegerType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("actor_key", T.LongType()),
    T.StructField("evntcls_key", T.LongType()),
    T.StructField("evntloc_key", T.LongType()),
    T.StructField("evntcat_key", T.LongType()),
    T.StructField("evntname", T.StringType()),
    T.StructField("actorname", T.StringType()),
    T.StructField("goldstein_scale", GOLDSTEIN_TYPE),
    T.StructField("num_mentions", T.IntegerType()),
    T.StructField("evnt_cnt", T.IntegerType()),
])

CALENDAR_SCHEMA = T.StructType([
    T.StructField("datekey", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("dayofweekname", T.StringType()),
    T.StructField("dayofweek", T.IntegerType()),
    T.StructField("dayofmonth", T.IntegerType()),
    T.StructField("dayofyear", T.IntegerType()),
    T.StructField("calendarweek", T.IntegerType()),
    T.StructField("calendarmonthname", T.StringType()),
    T.StructField("calendarmonth", T.IntegerType()),
    T.StructField("calendaryear", T.IntegerType()),
    T.StructField("lastdayinmonth", T.StringType()),
])
