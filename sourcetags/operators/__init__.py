"""DataFrame operators: expansion, profiles, tagging, calibration, reach, periods, text."""
