"""The levels of a dotted category path such as ``garden.tools.rake``."""

from pyspark.sql import Column
from pyspark.sql.functions import get, split, substring_index

LEVEL_COLUMNS = tuple(f"category_level_{depth}" for depth in range(1, 5))


def category_levels(category_col: str = "category_code") -> list[Column]:
    """Return the first four levels of a path. Empty levels stay empty; missing levels are null."""
    levels = split(category_col, r"\.", len(LEVEL_COLUMNS) + 1)
    return [get(levels, index).alias(name) for index, name in enumerate(LEVEL_COLUMNS)]


def top_category(category_col: str = "category_code") -> Column:
    """Return the top-level category without splitting the whole path."""
    return substring_index(category_col, ".", 1).alias(LEVEL_COLUMNS[0])
