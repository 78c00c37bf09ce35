"""Jobs: each function takes a session and the folder of stored tables and returns a DataFrame.

Functions that produce files also take an ``output_dir``; when it is given the
job writes its tables there (replacing an earlier run) and returns them read back.
"""
