"""The five headline KPIs, plus the trends and breakdowns shown alongside them on a dashboard."""
