"""Parse years, region names and categories from the text fields of a statistical export."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
UNICODE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"


def parse_year(text: str) -> Column:
    """Parse a string such as ``' 2019'`` as an integer; return null for ``'2019p'``, ``'2019.0'`` and the like."""
    year = f"try_cast({text} AS int)"
    # The cast alone would also ignore control characters. Four plain digits take a fast path that skips the regex.
    is_four_digits = f"octet_length({text}) = 4 AND {year} >= 1000"
    return F.expr(
        f"if({is_four_digits} OR {text} RLIKE r'{INTEGER_PATTERN}', {year}, NULL)"
    )


def is_year_in(years: Iterable[int]) -> Column:
    """Check whether the ``year`` column is in ``years``."""
    return F.expr(f"year IN ({', '.join(str(int(year)) for year in years)})")


def year_start(year: str) -> Column:
    """Return 1 January of the year, the date used to represent an annual value."""
    return F.expr(f"make_date({year}, 1, 1)")


def region_name(label: str) -> Column:
    """Extract the name from ``'Name <CODE>'``, trimming spaces but not tabs or non-breaking spaces."""
    return F.expr(f"trim(substring_index({label}, '<', 1))")


def stripped_region_name(label: str) -> Column:
    """Extract the name from ``'Name <CODE>'``, trimming all leading and trailing Unicode whitespace."""
    return F.btrim(region_name(label), F.lit(UNICODE_SPACE))


def region_code(label: str) -> Column:
    """Extract the untrimmed code from ``'Name <CODE>'``; return null if it is empty or either bracket is missing."""
    return F.expr(f"nullif(regexp_extract({label}, '^[^<]*<([^>]*)>', 1), '')")


@dataclass(frozen=True)
class LabelClassifier:
    """Maps free-text labels to a fixed set of classes using the first matching rule.

    Attributes:
        rules: ``(text to match, class name)`` pairs, in priority order.
        default: Class for unmatched labels, including null.
        fold: Case conversion applied to labels before substring matching. If omitted, labels must match exactly.
    """

    rules: tuple[tuple[str, str], ...]
    default: str
    fold: Callable[[Column], Column] | None = None

    @property
    def classes(self) -> list[str]:
        """All possible classes, including the default."""
        return [*(name for _, name in self.rules), self.default]

    def classify(self, df: DataFrame, label: str, output_col: str) -> DataFrame:
        """Classify column ``label`` and add the result as column ``output_col``."""
        # Normalize case in a separate projection so it runs once per row instead of once per rule.
        normalized_df = df.withColumn(
            output_col, self.fold(F.col(label)) if self.fold else F.col(label)
        )
        text = F.col(output_col)
        result = F.lit(self.default)
        for pattern, name in reversed(self.rules):
            result = F.when(
                text.contains(pattern) if self.fold else text == pattern, name
            ).otherwise(result)
        return normalized_df.withColumn(output_col, result)
