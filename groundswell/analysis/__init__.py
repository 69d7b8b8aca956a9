"""Reports for explaining trends, evaluating the detector and monitoring input data quality."""
