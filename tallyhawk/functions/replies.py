"""Parse chat service replies and map each failure status to a fallback message."""

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, when

from tallyhawk.functions.text import strip_white_space

# Messages shown to the reviewer in place of an explanation, keyed by reply status.
FALLBACK_MESSAGES = {
    "unreachable": "(LLM nedostupné)",
    "failed": "(LLM selhalo)",
    "malformed": "(LLM odpověď v neočekávaném tvaru)",
    "empty": "(prázdná odpověď)",
}
CONTENT_PATH = "choices[0].message.content"
ERROR_PATH = "error.message"

# Spark's parsers ignore anything after the first JSON value. To detect trailing content, wrap the body in an array
# with its own hash as a sentinel second element, which any trailing content would displace.
_BODY_WITH_SENTINEL = "concat('[', body, ',', string(xxhash64(body)), ']')"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_IS_JSON = f"(get(from_json({_BODY_WITH_SENTINEL}, 'array<string>', {_STRICT_JSON_OPTIONS}), 1) <=> string(xxhash64(body)))"


def extract_reply_content() -> Column:
    """Extract the variant at `CONTENT_PATH` from `body`, or SQL null if the JSON is invalid or the path is missing."""
    return expr(_extract_json_path(CONTENT_PATH))


def extract_reply_text(content: str = "content") -> Column:
    """Return the trimmed text of an `extract_reply_content` column, or null if the content is not a string."""
    text = expr(f"if(schema_of_variant({content}) = 'STRING', string({content}), NULL)")
    return strip_white_space(text)


def reply_status(content: str = "content", text: str = "text") -> Column:
    """Return "ok" or the `FALLBACK_MESSAGES` key for the failure. A null `transport` means no reply was received."""
    return expr(f"""
        CASE WHEN transport IS NULL OR transport = 'unreachable' THEN 'unreachable'
             WHEN transport != 'ok' THEN 'failed'
             WHEN {content} IS NULL THEN 'malformed'
             WHEN {text} IS NULL THEN 'failed'
             WHEN {text} = '' THEN 'empty'
             ELSE 'ok' END
        """)


def text_or_fallback(status: str = "status", text: str = "text") -> Column:
    """Return the reply text, or the fallback message for its failure status."""
    return coalesce(
        *(
            when(col(status) == name, message)
            for name, message in FALLBACK_MESSAGES.items()
        ),
        col(text),
    )


def failure_cause(content: str = "content", text: str = "text") -> Column:
    """Classify why a call returned no explanation, in more detail than `reply_status`. Return null on success."""
    return expr(f"""
        CASE WHEN transport IS NULL THEN 'no_reply'
             WHEN transport != 'ok' THEN 'transport'
             WHEN body IS NULL THEN 'no_body'
             WHEN {content} IS NULL THEN
                 CASE WHEN NOT {_IS_JSON} THEN 'invalid_json'
                      WHEN {_extract_service_error()} IS NOT NULL THEN 'service_error'
                      ELSE 'no_content' END
             WHEN {text} IS NULL THEN 'not_text'
             WHEN {text} = '' THEN 'blank' END
        """)


def failure_detail(cause: str = "failure_cause") -> Column:
    """Return diagnostics for a `failure_cause`: the transport `error`, the service's error message or the raw body."""
    return expr(f"""
        CASE WHEN {cause} = 'transport' THEN error
             WHEN {cause} = 'service_error' THEN {_extract_service_error()}
             WHEN {cause} IN ('invalid_json', 'no_content', 'not_text') THEN body END
        """)


def _extract_service_error() -> str:
    """Build SQL that extracts the string at `ERROR_PATH` from `body`, or null if there is none."""
    string_or_null = (
        "said -> if(schema_of_variant(said) = 'STRING', string(said), NULL)"
    )
    return f"transform(array({_extract_json_path(ERROR_PATH)}), {string_or_null})[0]"


def _extract_json_path(path: str) -> str:
    """Build SQL that extracts `path`. Duplicate keys are valid JSON but fail variant parsing, so they use a fallback."""
    sentinel_matches = "try_variant_get(json, '$[1]', 'bigint') = xxhash64(body)"
    from_variant = f"if({sentinel_matches}, try_variant_get(json, '$[0].{path}'), NULL)"
    extract_with_fallback = f"json -> if(json IS NULL, if({_IS_JSON}, {_extract_json_path_last_wins(path)}, NULL), {from_variant})"
    return f"transform(array(try_parse_json({_BODY_WITH_SENTINEL})), {extract_with_fallback})[0]"


def _extract_json_path_last_wins(path: str) -> str:
    """Build SQL that traverses `path`, using the last value of duplicate keys. Non-string results become JSON null.

    Each level is parsed as text, so all strings, including keys, are prefixed with "s" to distinguish them from other
    types.
    """
    *parent_steps, leaf_key = re.findall(r"\w+", path)
    prefixed_body = r"""regexp_replace(body, r'"((?:[^"\\]|\\.)*+)"', '"s$1"')"""
    parent = reduce(_extract_json_child, parent_steps, prefixed_body)
    value = _extract_json_child(parent, leaf_key)
    return f"""CASE WHEN startswith({value}, 's') THEN cast(substr({value}, 2) AS variant)
                    WHEN array_contains(json_object_keys({parent}), 's{leaf_key}') THEN parse_json('null') END"""


def _extract_json_child(parent: str, step: str) -> str:
    if step.isdigit():
        return f"get(from_json({parent}, 'array<string>'), {step})"
    return f"from_json({parent}, 's{step} string').s{step}"
