"""Parsing of the model's compound labels, ``class_basin[_IRR|_RFD][_hi|_lo]``."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    get,
    instr,
    lit,
    split,
    substr,
    when,
)

# Label tokens for irrigated land, rainfed land and high management.
IRRIGATED = "IRR"
RAINFED = "RFD"
HIGH_MANAGEMENT = "hi"

# Second tokens that are part of the class name, as in Root_Tuber or biomass_grass.
COMPOUND_SUFFIXES = ("Tuber", "grass", "tree")


@dataclass(frozen=True)
class LabelGrammar:
    """Rules for parsing labels. Token matching is exact and case-sensitive."""

    delimiter: str = "_"
    compound_endings: tuple[str, ...] = COMPOUND_SUFFIXES

    def tokens(self, label: Column) -> Column:
        """Split the label into tokens, keeping empty ones."""
        return split(label, re.escape(self.delimiter))

    def is_decodable(self, label: Column) -> Column:
        """Check whether a token follows the class. Never null, and cheap to run on every row."""
        remainder = substr(label, instr(label, self.delimiter) + len(self.delimiter))
        decodable = label.isNotNull() & label.contains(self.delimiter)
        for suffix in self.compound_endings:
            decodable &= ~(label.endswith(suffix) & (remainder == suffix))
        return decodable

    def base_class(self, tokens: Column) -> Column:
        """Return the land class without its water-use suffix."""
        return array_join(F.slice(tokens, 1, self._class_width(tokens)), self.delimiter)

    def basin(self, tokens: Column) -> Column:
        """Return the basin's short name, or null if the label ends with the class."""
        return get(tokens, self._class_width(tokens))

    def water_use(self, tokens: Column) -> Column:
        """Return the irrigated or rainfed suffix, or an empty string. Irrigated takes priority."""
        suffixes = [
            when(array_contains(tokens, token), self.delimiter + token)
            for token in (IRRIGATED, RAINFED)
        ]
        return coalesce(*suffixes, lit(""))

    def _class_width(self, tokens: Column) -> Column:
        return when(get(tokens, 1).isin(*self.compound_endings), 2).otherwise(1)


STANDARD_GRAMMAR = LabelGrammar()
