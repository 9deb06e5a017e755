"""The flight models as lazy DataFrame plans, from raw text to marts and metrics."""
