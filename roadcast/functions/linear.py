"""Linear multi-class models, represented as one weight array per class."""

from roadcast.defaults import CLASSES
from roadcast.functions.sql import Sql, let


def has_shape(weights: Sql, n_features: Sql) -> Sql:
    """Check whether `weights` has one row per class, each of length `n_features`. Never null."""
    row_sizes_match = f"forall({weights}, row -> size(row) = {n_features})"
    return f"coalesce(size({weights}) = {CLASSES} AND {row_sizes_match}, false)"


def margins(weights: Sql, features: Sql) -> Sql:
    """Compute each class's dot product with the features, summing in order so identical rows tie."""
    dot_product = "aggregate(zip_with(row, vector, (w, x) -> w * x), 0D, (total, term) -> total + term)"
    return let("vector", features, f"transform({weights}, row -> {dot_product})")


def predicted_class(weights: Sql, features: Sql) -> Sql:
    """Return the class with the largest margin (lowest class on ties), or null without weights."""
    return index_of_max(margins(weights, features))


def index_of_max(values: Sql) -> Sql:
    """Return the zero-based index of the first maximum (argmax)."""
    return let("values", values, "int(array_position(values, array_max(values)) - 1)")
