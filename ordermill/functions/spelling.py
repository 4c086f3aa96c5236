"""Case and Unicode normalisation for name matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_text(text: Column) -> Column:
    """Apply locale-independent lowercasing and NFC normalisation. Spark has no NFC built-in."""

    @F.pandas_udf("string")
    def normalise(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda s: unicodedata.normalize("NFC", s.lower()), na_action="ignore"
        )

    return normalise(text)
