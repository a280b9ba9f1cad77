"""Job entry points. Each job takes a SparkSession and the folder of input tables, and returns a DataFrame.

Jobs that write output also take an `output_dir`. They write only to their own subfolders and are safe to rerun
after a completed or interrupted run. The default is a scratch folder that lasts for the application's lifetime.
"""
