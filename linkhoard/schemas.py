"""Fixed schemas of the stored collection and of the request logs.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
TS = T.TimestampType()
TAGS = T.ArrayType(STR, containsNull=False)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BOOKMARKS = _struct(("id", LONG), ("url", STR), ("name", STR),
                    ("creation_time", LONG), ("description", STR))
BOOKMARK_TAGS = _struct(("tag_name", STR), ("bookmark_id", LONG))
FAVORITE_PATHS = _struct(("path", STR))
LINK_DUMPS = _struct(("file", STR), ("submitted_at", TS), ("batch_tags", STR),
                     ("content", STR))
EDIT_REQUESTS = _struct(("seq", LONG), ("id", LONG), ("name", STR), ("url", STR),
                        ("description", STR), ("tags", STR), ("sent_at", TS))
TAG_REQUESTS = _struct(("seq", LONG), ("bookmark_id", LONG), ("tag", STR),
                       ("sent_at", TS))
DELETE_REQUESTS = _struct(("seq", LONG), ("bookmark_id", LONG), ("sent_at", TS))
TAG_ADMIN_REQUESTS = _struct(("seq", LONG), ("action", STR), ("tag_name", STR),
                             ("new_name", STR), ("sent_at", TS))
SEARCH_REQUESTS = _struct(("query_id", LONG), ("q", STR), ("d", STR), ("tz", STR),
                          ("sent_at", TS))
AUTOCOMPLETE_INPUTS = _struct(("input_id", LONG), ("input", STR))
NEAR_REQUESTS = _struct(("query_id", LONG), ("phrases", T.ArrayType(STR)), ("distance", LONG),
                        ("sent_at", TS))

TABLES = {
    "bookmarks": BOOKMARKS,
    "bookmark_tags": BOOKMARK_TAGS,
    "favorite_paths": FAVORITE_PATHS,
    "link_dumps": LINK_DUMPS,
    "edit_requests": EDIT_REQUESTS,
    "tag_requests": TAG_REQUESTS,
    "delete_requests": DELETE_REQUESTS,
    "tag_admin_requests": TAG_ADMIN_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
    "autocomplete_inputs": AUTOCOMPLETE_INPUTS,
    "near_requests": NEAR_REQUESTS,
}

# Column order of a bookmark row carrying its tag set.
ROW_COLUMNS = ["id", "url", "name", "creation_time", "description", "tags"]
