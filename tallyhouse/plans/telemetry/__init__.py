"""App telemetry: audits, cleaning, a star schema and the product metrics on top of it.

"FTUE" is the first-time user experience, the app's onboarding.
"""
