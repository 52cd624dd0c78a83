"""Tables maintained by Structured Streaming jobs.

No job uses a watermark, so late data is never dropped. Each table converges to the result of a
batch job over the same rows, regardless of arrival order.
"""
