"""A labelled sample as a line of text: `(3.0,[41.25,60.0,7.0])`."""

from roadcast.functions.sql import Sql, let


def format_sample(label: Sql, features: Sql) -> Sql:
    """Format a sample as a line. Numbers always have a decimal point and never an exponent."""
    compact_text = f"array_join(CAST({features} AS ARRAY<STRING>), ',')"
    fixed_point_text = (
        f"array_join(transform({features}, x -> format_string('%.36f', x)), ',')"
    )
    features_text = let(
        "text", compact_text, f"if(contains(text, 'E'), {fixed_point_text}, text)"
    )
    return f"concat('(', string({label}), '.0,[', {features_text}, '])')"


def parse_sample_label(line: Sql) -> Sql:
    """Parse the label from a sample line."""
    return f"int(substr(substring_index({line}, '.', 1), 2))"


def parse_sample_features(line: Sql) -> Sql:
    """Parse the feature array from a sample line."""
    features_text = f"substring_index(substring_index({line}, '[', -1), ']', 1)"
    return f"CAST(split({features_text}, ',') AS ARRAY<DOUBLE>)"
