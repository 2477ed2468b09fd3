"""The ad log's fixed 85-field layout and the coded values it carries."""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 ad-log fields in file order, as "name type" with s = string,
# i = int, d = double.  Raw lines carry them in exactly this order.
LOG_FIELDS_TEXT = """
sessionid s, advertisersid i, adorderid i, adcreativeid i, adplatformproviderid i,
sdkversion s, adplatformkey s, putinmodeltype i, requestmode i, adprice d,
adppprice d, requestdate s, ip s, appid s, appname s,
uuid s, device s, client i, osversion s, density s,
pw i, ph i, long s, lat s, provincename s,
cityname s, ispid i, ispname s, networkmannerid i, networkmannername s,
iseffective i, isbilling i, adspacetype i, adspacetypename s, devicetype i,
processnode i, apptype i, district s, paymode i, isbid i,
bidprice d, winprice d, iswin i, cur s, rate d,
cnywinprice d, imei s, mac s, idfa s, openudid s,
androidid s, rtbprovince s, rtbcity s, rtbdistrict s, rtbstreet s,
storeurl s, realip s, isqualityapp i, bidfloor d, aw i,
ah i, imeimd5 s, macmd5 s, idfamd5 s, openudidmd5 s,
androididmd5 s, imeisha1 s, macsha1 s, idfasha1 s, openudidsha1 s,
androididsha1 s, uuidunknow s, userid s, iptype i, initbidprice d,
adpayment d, agentrate d, lomarkrate d, adxrate d, title s,
keywords s, tagid s, callbackdate s, channelid s, mediatype i
"""

_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

LOG_FIELDS: list[tuple[str, str]] = [
    tuple(item.split()) for item in LOG_FIELDS_TEXT.replace("\n", " ").split(",") if item.strip()
]

LOG_SCHEMA = T.StructType([T.StructField(name, _TYPES[code], True) for name, code in LOG_FIELDS])
LOG_COLUMNS = [name for name, _ in LOG_FIELDS]
N_LOG_FIELDS = len(LOG_FIELDS)

# Device-id columns in the order that picks a row's user id, with the prefix
# each id gets: raw ids, then MD5 digests, then SHA-1 digests.
DEVICE_ID_PREFIXES: list[tuple[str, str]] = [
    ("imei", "IM:"), ("mac", "MAC:"), ("openudid", "OPEN:"), ("androidid", "AN:"), ("idfa", "IDFA:"),
    ("imeimd5", "IM5:"), ("macmd5", "MAC5:"), ("openudidmd5", "OPEN5:"), ("androididmd5", "AN5:"), ("idfamd5", "IDFA5:"),
    ("imeisha1", "IM1:"), ("macsha1", "MAC1:"), ("openudidsha1", "OPEN1:"), ("androididsha1", "AN1:"), ("idfasha1", "IDFA1:"),
]
DEVICE_ID_COLUMNS = [c for c, _ in DEVICE_ID_PREFIXES]

# The nine funnel measures, in report order.
MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "impressions", "clicks",
    "bids", "wins", "ad_spend", "ad_cost",
]
COUNT_MEASURES = MEASURES[:7]
MONEY_MEASURES = MEASURES[7:]

# Columns a funnel reads besides its grouping keys.
FUNNEL_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]

REGION_KEYS = ["provincename", "cityname"]
