"""Parsing of page bodies: JSON arrays of listing objects.

``from_json`` with a fixed schema of 16 text fields does the work on the JVM. Unknown fields are
ignored, missing or JSON-null fields give NULL, and a number or nested value gives its JSON text.
The parser itself stops after the first complete value, so a body is put into one more pair of
brackets: it is valid only if exactly one array stands inside them. Numbers in the 16 fields are put
into quotes first, which keeps their text as it is (41.50 stays 41.50); what is no JSON number stays
unquoted and makes the body invalid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.schemas import RAW_FIELDS, RAW_RECORD

_JSON_SPACE = " \t\r\n"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: The colon and the whole number after the name of a raw field. The cheap look ahead comes first: most
#: quotes in a body are not followed by a number.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_RAW_NAME = rf'(?<="(?:{"|".join(RAW_FIELDS)})")'
_NUMBER_FIELDS = rf'"(?=\s*:\s*[-0-9]){_RAW_NAME}(\s*:\s*)({_NUMBER})(?=\s*[,}}\]])'
_NESTED_VALUE = rf'"(?=\s*:\s*[\[{{]){_RAW_NAME}'


def _only_array(body: Column, element: T.DataType) -> Column:
    """The one array that the body consists of, with elements of that type, or NULL."""
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    arrays = F.from_json(wrapped, T.ArrayType(T.ArrayType(element)), _STRICT)
    # Bound to a variable, the parsed body is read twice but parsed once.
    only = F.transform(F.array(arrays), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0))))
    return F.get(only, F.lit(0))


def _objects(body: Column, kind: T.DataType) -> Column:
    """Elements read one by one: those that are no objects give NULL."""
    return F.transform(
        _only_array(body, T.StringType()),
        lambda e: F.when(e.startswith("{"), F.from_json(e, kind, _STRICT)),
    )


def _records(body: Column) -> Column:
    return F.coalesce(_only_array(body, RAW_RECORD), _objects(body, RAW_RECORD))


def _with_nested(plain: Column, quoted: Column) -> Column:
    """``quoted`` records, but values that are objects or arrays as they stand in ``plain`` ones."""

    def field(p: Column, q: Column, name: str) -> Column:
        return F.when(p[name].rlike(r"^[\[{]"), p[name]).otherwise(q[name]).alias(name)

    def record(p: Column, q: Column) -> Column:
        return F.when(q.isNotNull(), F.struct(*(field(p, q, name) for name in RAW_FIELDS)))

    return F.zip_with(plain, quoted, record)


def listing_array(body) -> Column:
    """``array<struct<16 strings>>`` of a body, or NULL when the body is not a valid JSON array.

    An element that is not an object gives a NULL record and leaves the others as they are.
    """
    body = _c(body)
    quoted = _records(F.regexp_replace(body, _NUMBER_FIELDS, '"$1"$2"'))
    return F.when(body.rlike(_NESTED_VALUE), _with_nested(_records(body), quoted)).otherwise(quoted)


def is_json_array(body) -> Column:
    """True when the body is a valid JSON array (NULL and truncated bodies are not)."""
    return _only_array(_c(body), T.StringType()).isNotNull()


def parse_listing_body(body) -> Column:
    """Records of a body for ``inline``: its elements, or one all-NULL record when the body is not a
    valid JSON array (as a line-oriented JSON reader yields for a corrupt line)."""
    arr = listing_array(body)
    return F.coalesce(arr, F.array(F.lit(None).cast(RAW_RECORD)))


def record_all_null(prefix: str = "") -> Column:
    """True when the 16 raw fields of a parsed record are all NULL."""
    cond = F.lit(True)
    for f in RAW_FIELDS:
        cond = cond & F.col(prefix + f).isNull()
    return cond


def json_object_keys_array(body) -> Column:
    """``array<map<string,string>>`` of a valid array body, for key-level inspection."""
    return _objects(_c(body), T.MapType(T.StringType(), T.StringType()))
