"""Tables that are updated incrementally as events and participant changes arrive.

No job sets a watermark, so late-arriving records are processed even if they are years late.
"""
