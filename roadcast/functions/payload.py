"""The wire format: one JSON object per vehicle, such as `{"monitor_id":"0107","speed":"052"}`."""

from roadcast.functions.sql import Sql, full_match

# Producers zero-pad the id and the speed to these widths.
ID_DIGITS = 4
SPEED_DIGITS = 3

_CANONICAL_PAYLOAD_PATTERN = r'\{"monitor_id":"[0-9]+","speed":"[0-9]+"\}'
_UNQUOTED_ID_PATTERN = r'("monitor_id"\s*:\s*)(-?[0-9][-+.0-9eE]*)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)


def encode_payload(monitor_id: Sql, speed: Sql) -> Sql:
    """Serialize a reading to JSON. Padding never truncates a value and skips non-numeric ids."""
    is_short_id = f"octet_length({monitor_id}) < {ID_DIGITS} AND {full_match(monitor_id, '[0-9]+')}"
    padded_id = f"if({is_short_id}, lpad({monitor_id}, {ID_DIGITS}, '0'), {monitor_id})"
    pad_limit = 10 ** (SPEED_DIGITS - 1) - 1
    padded_speed = f"""CASE
        WHEN {speed} NOT BETWEEN -{pad_limit} AND {pad_limit} THEN string({speed})
        WHEN {speed} >= 0 THEN lpad(string({speed}), {SPEED_DIGITS}, '0')
        ELSE concat('-', lpad(string(-{speed}), {SPEED_DIGITS}, '0')) END"""
    return f"to_json(struct({padded_id} AS monitor_id, {padded_speed} AS speed))"


def parse_payload(payload: Sql) -> Sql:
    """Parse a payload into a struct of its top-level `monitor_id` and `speed` strings, plus `corrupt`.

    Unless the payload is exactly one JSON object, the struct is null or `corrupt` is set. Most
    payloads are in canonical form and take a string-splitting fast path that skips the JSON parser.
    """
    fast_path = f"""struct(
        substring_index(substring_index({payload}, '"', 4), '"', -1) AS monitor_id,
        substring_index(substring_index({payload}, '"', -2), '"', 1) AS speed,
        string(NULL) AS corrupt)"""
    # Quote numeric ids first, since the parser would normalize a value such as 1.50.
    quoted = f"""regexp_replace({payload}, r'{_UNQUOTED_ID_PATTERN}', '$1"$2"')"""
    parsed = f"from_json({quoted}, 'monitor_id STRING, speed STRING, corrupt STRING', {_STRICT_JSON_OPTIONS})"
    return f"""CASE WHEN {full_match(payload, _CANONICAL_PAYLOAD_PATTERN)} THEN {fast_path}
                    WHEN {_is_single_json_value(payload)} THEN {parsed} END"""


def parse_speed(text: Sql) -> Sql:
    """Parse a signed 32-bit integer, or return null. A plain cast would accept whitespace."""
    return (
        f"CASE WHEN {full_match(text, '[+-]?[0-9]+')} THEN try_cast({text} AS INT) END"
    )


def _is_single_json_value(text: Sql) -> Sql:
    """Check whether `text` is exactly one JSON value.

    `from_json` ignores anything after the first value, so wrap the text in an array and count its
    elements. The second count catches input that closes the wrapping array itself.
    """
    return (
        f"(json_array_length(concat('[', {text}, ']')) = 1"
        f" AND json_array_length(concat('[', {text}, ',0]')) = 2)"
    )
