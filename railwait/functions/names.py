"""Name normalisation for comparisons."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalise_name(name: Column) -> Column:
    """Normalise a name to lowercase Unicode NFC, trimming and collapsing spaces."""

    # Spark has no built-in Unicode normalisation.
    @pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return regexp_replace(trim(to_lowercase_nfc(name)), " +", " ")
