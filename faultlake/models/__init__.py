"""Classification, forecasting, clustering and survival models fitted on stored readings."""
