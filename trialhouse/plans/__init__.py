"""Jobs: loads into Silver, Gold marts, reports and checks."""
