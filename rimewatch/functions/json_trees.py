"""UDFs for arbitrarily nested JSON, which built-in expressions cannot traverse.

Both run on Arrow batches and expect a valid JSON object string or null. They are defined as
closures, so executors only need the standard library and pyarrow.
"""

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_hash(text: Column, *, spaced: bool, ascii_only: bool) -> Column:
    """Return the hex SHA-256 of canonical JSON: sorted keys, fixed spacing and verbatim numbers.

    ``spaced`` adds a space after each comma and colon, and ``ascii_only`` escapes non-ASCII
    characters.
    """
    comma, colon = (b", ", b": ") if spaced else (b",", b":")

    def hash_batch(documents: pa.Array) -> pa.Array:
        # Decode numbers as bytes to preserve their formatting and distinguish them from strings.
        decode = json.JSONDecoder(parse_int=str.encode, parse_float=str.encode).decode
        encode = json.JSONEncoder(ensure_ascii=ascii_only).encode

        def serialize(document: object) -> Iterator[str]:
            """Yield JSON tokens, emitting bytes on the stack verbatim and encoding other values."""
            stack = [document]
            while stack:
                match value := stack.pop():
                    case bytes():
                        yield value.decode()
                    case dict() if value:
                        stack.append(b"}")
                        for key in sorted(value, reverse=True):
                            stack += [value[key], colon, key, comma]
                        stack[-1] = b"{"
                    case list() if value:
                        stack.append(b"]")
                        for item in reversed(value):
                            stack += [item, comma]
                        stack[-1] = b"["
                    case _:
                        yield encode(value)

        def hash_document(document: str) -> str:
            canonical = "".join(serialize(decode(document)))
            return hashlib.sha256(canonical.encode(errors="surrogatepass")).hexdigest()

        return pa.array(
            [text and hash_document(text) for text in documents.to_pylist()],
            pa.string(),
        )

    return F.arrow_udf(hash_batch, "string")(text)


def leaf_paths(text: Column) -> Column:
    """Return the dot-separated key paths of all non-object values in a JSON object.

    Nearly all messages are flat and handled in the JVM; only nested ones are parsed in Python.
    """

    def extract_paths_batch(documents: pa.Array) -> pa.Array:
        def extract_paths(document: str) -> list[str]:
            paths, stack = [], [("", json.loads(document))]
            while stack:
                prefix, members = stack.pop()
                for key, value in members.items():
                    if isinstance(value, dict):
                        stack.append((f"{prefix}{key}.", value))
                    else:
                        paths.append((prefix + key).encode(errors="replace").decode())
            return paths

        batch_paths = [text and extract_paths(text) for text in documents.to_pylist()]
        return pa.array(batch_paths, pa.list_(pa.string()))

    may_be_nested = (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("{"))) > 1
    )
    nested_paths = F.arrow_udf(extract_paths_batch, "array<string>")(
        F.when(may_be_nested, text)
    )
    return F.coalesce(nested_paths, F.json_object_keys(text))
