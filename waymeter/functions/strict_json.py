"""Strictly typed JSON parsing with Spark's built-in parser.

``from_json`` is too lenient for validation: it reads ``5`` as the string ``"5"``, ignores text
after the object, and matches names case-sensitively. So every string in the text is first tagged
with a ``~`` after its opening quote, and objects are parsed as maps of *tokens*. A token that
starts with the tag is a string; any other is the JSON text of a number, boolean, array or object.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from waymeter.functions.sql import finite_or_null, let

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'

# Matches an unpaired surrogate escape, capturing the text since the previous match as group 1.
# Unpaired surrogates are parsed as the replacement character.
_LONE_SURROGATE = r"(?i)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)*+)\\(?-i:u)d[89a-f][0-9a-f]{2}"

_PARSER_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'broken')"""

# Matches an RFC 3339 timestamp. The groups are the local datetime, truncated to microseconds, and
# the UTC offset's sign, hours and minutes.
_RFC_3339 = (
    r"^~(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6}|(?!\d)))\d*"
    r"(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))\z"
)


@dataclass(frozen=True)
class JsonType:
    """A token parser for one JSON type. ``convert`` returns null on a type mismatch, and
    ``default`` is used for a missing or null member."""

    convert: Callable[[str], str]
    default: str = "NULL"


def parse_json_object(text: str) -> str:
    """Parse text into a map of members, or null unless it is exactly one JSON object.

    A sentinel object is appended to detect trailing content. Its key is untagged, so the input
    cannot forge it, and it is the second item only if nothing else follows the first.
    """
    sanitized = rf"""if(contains({text}, r'\ud') OR contains({text}, r'\uD'),
        regexp_replace({text}, r'{_LONE_SURROGATE}', r'$1\\ufffd'), {text})"""
    tagged = f"""regexp_replace({sanitized}, r'{_STRING_LITERAL}', '"~$1')"""
    wrapped = f"""concat('{{"items":[', {tagged}, ',{{"end":0}}]}}')"""
    parsed = f"from_json({wrapped}, 'items array<map<string,string>>, broken string', {_PARSER_OPTIONS})"
    is_single_object = (
        "p.json.broken IS NULL AND get(p.json.items, 1)['end'] IS NOT NULL"
    )
    return let("p", {"json": parsed}, f"if({is_single_object}, p.json.items[0], NULL)")


def parse_nested_object(token: str) -> str:
    """Parse an object token into a map of members, or null for any other token."""
    return f"""CASE WHEN {token} = '{{}}' THEN map()
        WHEN startswith({token}, '{{') THEN from_json({token}, 'map<string,string>') END"""


def extract_tokens(members: str, names: list[str]) -> str:
    """Return an array of each name's token, ignoring ASCII case and using the last duplicate key.

    Keys are searched as one comma-separated string, which is much faster than searching an array.
    """
    normalize_key = f"key -> translate(key, ',{ascii_uppercase}', ';{ascii_lowercase}')"
    reversed_members = {
        "keys": f"array_join(reverse(transform(map_keys(o.members), {normalize_key})), ',')",
        "tokens": "reverse(map_values(o.members))",
    }
    lookup_keys = ", ".join(f"'~{name}'" for name in names)
    tokens = f"transform(array({lookup_keys}), name -> get(m.tokens, find_in_set(name, m.keys) - 1))"
    lookup_expr = let("m", reversed_members, f"if(m.keys IS NULL, NULL, {tokens})")
    return let("o", {"members": members}, lookup_expr)


def _parse_string(token: str) -> str:
    return f"if(startswith({token}, '~'), substr({token}, 2), NULL)"


def _parse_boolean(token: str) -> str:
    return f"CASE {token} WHEN 'true' THEN true WHEN 'false' THEN false END"


def _parse_number(token: str) -> str:
    """Parse a number token, returning null if it overflows a double."""
    return finite_or_null(f"try_cast({token} AS double)")


def _extract_time_part(token: str, group: int) -> str:
    return f"regexp_extract({token}, r'{_RFC_3339}', {group})"


def _parse_timestamp(token: str) -> str:
    local_time, sign, hours, minutes = (
        _extract_time_part(token, group) for group in range(1, 5)
    )
    offset_minutes = (
        f"int({sign} || '0' || {hours}) * 60 + int({sign} || '0' || {minutes})"
    )
    local_micros = f"unix_micros(try_cast({local_time} || 'Z' AS timestamp))"
    return f"timestamp_micros({local_micros} - ({offset_minutes}) * 60000000L)"


def _parse_number_pair(token: str) -> str:
    items = f"if(startswith({token}, '['), from_json({token}, 'array<string>'), NULL)"
    all_numbers = (
        f"forall(a.items, item -> item IS NULL OR {_parse_number('item')} IS NOT NULL)"
    )
    pair = ", ".join(f"coalesce(double(get(a.items, {index})), 0D)" for index in (0, 1))
    return let("a", {"items": items}, f"if({all_numbers}, array({pair}), NULL)")


def _parse_typed_members(token: str) -> str:
    add_position = "(entry, position) -> struct(entry.key, position, entry.value)"
    entries = f"sort_array(transform(map_entries({parse_nested_object(token)}), {add_position}))"
    deduplicated = "filter(s.entries, (entry, i) -> entry.key IS DISTINCT FROM get(s.entries, i + 1).key)"
    json_type = """CASE coalesce(left(entry.value, 1), 'n')
        WHEN '~' THEN 'string' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
        WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE 'number' END"""
    typed_entry = f"""named_struct('key', substr(entry.key, 2), 'json_type', {json_type},
        'text_value', {_parse_string("entry.value")}, 'bool_value', {_parse_boolean("entry.value")})"""
    return let(
        "s", {"entries": entries}, f"transform({deduplicated}, entry -> {typed_entry})"
    )


STRING = JsonType(_parse_string, "''")
BOOLEAN = JsonType(_parse_boolean, "false")
INTEGER = JsonType(lambda token: f"try_cast({token} AS bigint)", "0L")
NUMBER = JsonType(_parse_number, "0D")
TIMESTAMP = JsonType(_parse_timestamp)

# A timestamp's local datetime, ignoring its UTC offset.
TIMESTAMP_NTZ = JsonType(
    lambda token: f"try_cast({_extract_time_part(token, 1)} AS timestamp_ntz)"
)

# An array of numbers, truncated or zero-padded to two elements.
NUMBER_PAIR = JsonType(_parse_number_pair, "array(0D, 0D)")

# An object with members of any type, as an array ordered by key with one element per distinct
# key: `key`, `json_type`, `text_value` and `bool_value`.
ANY_OBJECT = JsonType(_parse_typed_members, "array()")
