"""Column functions. All are built-in Spark expressions, so they stay inside whole-stage codegen."""

from landfall.functions.casts import whole_number
from landfall.functions.dates import (
    date_parts,
    mmddyyyy_date,
    sas_date,
    sas_date_text,
)
from landfall.functions.labels import age_band, climate_band, code_label
from landfall.functions.names import align_name, recode

__all__ = [
    "whole_number",
    "date_parts",
    "mmddyyyy_date",
    "sas_date",
    "sas_date_text",
    "age_band",
    "climate_band",
    "code_label",
    "align_name",
    "recode",
]
