"""Business operators: functions from DataFrames to DataFrames."""
