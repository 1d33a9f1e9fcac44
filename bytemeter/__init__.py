"""bytemeter: network usage analytics on PySpark.

Decodes the devices topic, archives it by UTC hour, joins messages to the
user store, and computes byte totals per antenna, app and user (5-minute,
streamed; hourly, in batch) and the hourly quota report. See README.md.
"""
