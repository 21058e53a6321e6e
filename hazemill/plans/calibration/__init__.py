"""Station bias, outliers and the calibration of low-cost sensors."""
