"""Declared schemas of the event tables and of the records the jobs exchange.

Schemas are explicit so that readers never infer types from data and so that a
streaming reader can be started before any file exists.
"""

from pyspark.sql import types as T

CART_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("user_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
])

CATALOG_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
])

SERVER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("player_id", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("game_id", T.StringType()),
    T.StructField("player_ids", T.ArrayType(T.StringType())),
    T.StructField("map_id", T.StringType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("game_type", T.StringType()),
])

THRESHOLD_RULES = T.StructType([
    T.StructField("rule_id", T.LongType(), False),
    T.StructField("effective_ts", T.TimestampType(), False),
    T.StructField("threshold", T.IntegerType(), False),
])

PEOPLE = T.StructType([
    T.StructField("person_id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

PERSON_TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("timestampType", T.IntegerType(), False),
])

TEXT_LINES = T.StructType([T.StructField("value", T.StringType(), False)])

NUMBER_FEED = T.StructType([
    T.StructField("source_id", T.IntegerType(), False),
    T.StructField("seq", T.LongType(), False),
    T.StructField("n", T.LongType(), False),
    T.StructField("emitted_ts", T.TimestampType(), False),
])

BY_NAME = {
    "cart_events": CART_EVENTS,
    "catalog_events": CATALOG_EVENTS,
    "server_events": SERVER_EVENTS,
    "threshold_rules": THRESHOLD_RULES,
    "people": PEOPLE,
    "person_topic": PERSON_TOPIC,
    "text_lines": TEXT_LINES,
    "number_feed": NUMBER_FEED,
}

# Event type names of the two domains.
CART_ADD = "AddToShoppingCartEvent"
CART_REMOVE = "RemovedFromShoppingCartEvent"
PRODUCT_VIEWED = "ProductDetailsViewed"
PLAYER_REGISTERED = "PlayerRegistered"
PLAYER_ONLINE = "PlayerOnline"
PLAYER_OFFLINE = "PlayerOffline"
PLAYER_LOOKING = "PlayerIsLookingForAGame"
GAME_STARTED = "GameStarted"
GAME_FINISHED = "GameFinished"
GAME_TYPES = ("OneVsOne", "TwoVsTwo", "ThreeVsThree", "FourVsFour")
