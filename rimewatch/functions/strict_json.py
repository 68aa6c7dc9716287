"""Strict (RFC 8259) parsing of JSON messages with Spark's built-in ``from_json``.

By default, ``from_json`` ignores trailing text after the document and cannot distinguish ``4.5``
from ``"4.5"``. Two cheap rewrites of the input fix both problems without leaving the JVM:

* A marker space is inserted after every opening quote. Parsed strings then start with a space, and
  numbers, booleans and nested values do not.
* The document is parsed as the first item of an array whose second item is a sentinel with an
  unmarked string. No input can forge the sentinel, so its presence proves that the document was
  exactly one value.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from rimewatch.functions.numbers import parse_number
from rimewatch.functions.text import all_of, any_of, string_array_literal

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_MARKER = " "
_ESCAPED_QUOTE = '\\"'
_SENTINEL_KEY = "end"
_SENTINEL_ITEM = f'{{"{_SENTINEL_KEY}":"1"}}'

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"\d-]++)*+)([-+.\deE]++)'
# The parser passes numbers through a double, which is exact for up to 15 digits.
_LONG_NUMBER = r"[\d.]{16}"
_LONG_OR_NESTED_VALUE = rf"\s*+:\s*+(?:-?{_LONG_NUMBER}|[\[{{])"
_EMPTY_OBJECT = r"^\s*\{\s*\}"
_SURROGATE_PAIR = r"\\u(?i:d[89ab]..)\\u(?i:d[c-f]..)"
_NON_ASCII_ESCAPE = rf"{_SURROGATE_PAIR}|\\u(?!00[0-7]|(?i:d[89a-f]))...."


@dataclass(frozen=True)
class JsonFields:
    """Parser and accessors for selected top-level fields of a JSON string column.

    Keys are case-sensitive, and duplicate keys resolve to the last value. Numbers in ``texts``
    fields keep their original formatting; numbers in ``values`` fields keep their exact value.
    """

    source: str
    texts: Sequence[str] = ()
    values: Sequence[str] = ()

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse the source column once per row. Call this before using the accessors.

        The result is wrapped in a generator expression because Catalyst would otherwise inline the
        parser into every downstream filter that references a field.
        """
        source = F.col(self.source)
        item_schema = self._schema().add(_SENTINEL_KEY, StringType())

        def extract_fields(parsed: Column) -> Column:
            fields = parsed["items"][0]
            is_valid = (
                _is_complete(parsed) & parsed["items"][1][_SENTINEL_KEY].isNotNull()
            )
            has_unquoted_text = any_of(
                ~fields[_STRING_MARKER + name].startswith(_STRING_MARKER)
                for name in self.texts
            )
            reparsed = F.when(
                has_unquoted_text | self._may_round(),
                _parse_preserving_numbers(source, item_schema),
            )
            return F.when(is_valid, reparsed.otherwise(fields))

        documents = F.transform(
            F.array(_parse_as_item(_mark_strings(source), item_schema)), extract_fields
        )
        return df.withColumn(self._parsed, F.explode_outer(documents))

    def parse_inside(self, df: DataFrame, parent: "JsonFields") -> DataFrame:
        """Parse the nested object under the ``source`` key of an already parsed parent.

        There is no source column in this case, so only the field-level accessors can be used.
        """
        value = parent._marked(self.source)
        fields = F.when(value.startswith("{"), F.from_json(value, self._schema()))
        return df.withColumn(self._parsed, F.explode_outer(F.array(fields)))

    def is_object(self) -> Column:
        """Return whether the text is exactly one JSON object. If not, all fields are null."""
        return F.col(self._parsed).isNotNull()

    def is_filled_object(self) -> Column:
        """Return whether the text is a JSON object with at least one key."""
        return self.is_object() & ~F.col(self.source).rlike(_EMPTY_OBJECT)

    def is_json(self) -> Column:
        """Return whether the text is exactly one JSON value of any type."""
        return F.when(self.is_object(), True).otherwise(is_json(F.col(self.source)))

    def is_set(self, name: str) -> Column:
        """Return whether the field is present and not null."""
        return self._marked(name).isNotNull()

    def has_keys(self, *names: str) -> Column:
        """Return whether the text is an object with all given keys, even with null values."""
        missing_keys = F.array_except(
            string_array_literal(names), F.json_object_keys(self.source)
        )
        has_all_keys = F.when(self.is_object(), F.size(missing_keys) == 0).otherwise(
            False
        )
        if set(names) <= {*self.texts, *self.values}:
            # Avoid OR: subexpression elimination would eagerly extract the keys for every row.
            return F.when(all_of(map(self.is_set, names)), True).otherwise(has_all_keys)
        return has_all_keys

    def text(self, name: str) -> Column:
        """Return a string field's content, the JSON text of other types, or null if unset."""
        value = self._marked(name)
        return F.when(
            value.startswith(_STRING_MARKER), F.substr(value, F.lit(2))
        ).otherwise(_remove_markers(value))

    def scalar_text(self, name: str) -> Column:
        """Return the same as ``text``, but null for an object or an array."""
        value = self._marked(name)
        return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2))).when(
            ~value.startswith("{") & ~value.startswith("["), value
        )

    def number(self, name: str) -> Column:
        """Return the field as a double, or null if it is not an unquoted JSON number."""
        return self._unquoted(name).try_cast("double")

    def decimal(self, name: str, data_type: str) -> Column:
        """Parse the field like ``number``, but directly as a decimal; null if it does not fit."""
        return parse_number(self._unquoted(name), data_type)

    def object_text(self, name: str) -> Column:
        """Return the JSON text of the object under any key, or null if there is none.

        Number formatting is preserved. A flat object that is the last member, such as an envelope's
        payload, is extracted by regex without reparsing.
        """
        source = F.col(self.source)
        last_member_pattern = (
            rf'"{name}"(?<!\\"{name}")\s*+:\s*+(\{{[^{{}}]*+\}})\s*+\}}\s*+\z'
        )
        extracted = F.get(
            F.regexp_extract_all(source, F.lit(last_member_pattern), 1), 0
        )
        member = _parse_preserving_numbers(
            source, StructType().add(_STRING_MARKER + name, StringType())
        )
        objects = F.filter(
            F.array(member[_STRING_MARKER + name]), lambda value: value.startswith("{")
        )
        return F.when(
            self.is_object(), F.coalesce(extracted, _remove_markers(F.get(objects, 0)))
        )

    @property
    def _parsed(self) -> str:
        return f"_{self.source}_fields"

    def _may_round(self) -> Column:
        """Return whether any ``values`` field may hold a number that exceeds double precision.

        Searching for a key skips most of the text. Only documents with a long or nested value under
        that key, or with escapes that could hide the key, are scanned character by character.
        """
        if not self.values:
            return F.lit(False)
        source = F.col(self.source)
        patterns = (
            f'"{re.escape(name)}"{_LONG_OR_NESTED_VALUE}' for name in self.values
        )
        needs_full_scan = source.contains("\\") | any_of(map(source.rlike, patterns))
        return needs_full_scan & source.rlike(_LONG_NUMBER)

    def _marked(self, name: str) -> Column:
        return F.col(self._parsed)[_STRING_MARKER + name]

    def _unquoted(self, name: str) -> Column:
        value = self._marked(name)
        return F.when(~value.startswith(_STRING_MARKER), value)

    def _schema(self) -> StructType:
        names = (*self.texts, *self.values)
        return StructType(
            [StructField(_STRING_MARKER + name, StringType()) for name in names]
        )


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value; false for null."""
    return F.exists(
        F.array(_parse_as_item(_mark_strings(text), StringType())),
        lambda parsed: _is_complete(parsed)
        & parsed["items"][1].eqNullSafe(_SENTINEL_ITEM),
    )


def to_json_line(text: Column) -> Column:
    """Convert the text to a single line, unescaping non-ASCII characters if it is valid JSON."""

    def unescape(token: Column) -> Column:
        code_units = F.unhex(F.replace(token, F.lit("\\u")))
        is_escape = token.rlike(f"^(?:{_NON_ASCII_ESCAPE})")
        return F.when(is_escape, F.decode(code_units, "UTF-16BE")).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(rf"{_NON_ASCII_ESCAPE}|\\.|[^\\]++"), 0)
    unescaped = F.when(
        text.contains("\\u") & is_json(text),
        F.array_join(F.transform(tokens, unescape), ""),
    ).otherwise(text)
    return replace_line_breaks(unescaped)


def replace_line_breaks(text: Column) -> Column:
    """Replace line breaks with spaces. This does not change the value of a JSON document."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def _mark_strings(text: Column) -> Column:
    """Insert the string marker after every opening quote.

    A space after a closing quote is harmless, so only escaped quotes need the slower regex.
    """
    return F.when(
        text.contains(_ESCAPED_QUOTE),
        F.regexp_replace(text, rf'"({_STRING_BODY}"?)', f'"{_STRING_MARKER}$1'),
    ).otherwise(F.replace(text, F.lit('"'), F.lit('"' + _STRING_MARKER)))


def _remove_markers(nested: Column) -> Column:
    """Strip the string markers from a nested value and unquote its numbers."""
    return F.regexp_replace(
        nested, rf'("){_STRING_MARKER}({_STRING_BODY}")|"([^"]*+)"', "$1$2$3"
    )


def _parse_preserving_numbers(document: Column, schema: StructType) -> Column:
    """Parse a valid object with its numbers quoted, which is slower but keeps their formatting."""
    quoted = F.regexp_replace(_mark_strings(document), _NEXT_NUMBER, '$1"$2"')
    return F.from_json(quoted, schema)


def _parse_as_item(marked_text: Column, item_type: DataType) -> Column:
    wrapper_schema = (
        StructType().add("items", ArrayType(item_type)).add("error", StringType())
    )
    wrapped = F.concat(F.lit('{"items":['), marked_text, F.lit(f",{_SENTINEL_ITEM}]}}"))
    return F.from_json(wrapped, wrapper_schema, _PARSER_OPTIONS)


def _is_complete(parsed: Column) -> Column:
    return parsed["error"].isNull() & F.size(parsed["items"]).eqNullSafe(2)
