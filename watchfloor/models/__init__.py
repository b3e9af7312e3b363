"""Classification, forecasting, calibration and clustering models for alarms and dispositions."""
