"""Regression models of arrival delay: features, learners, cross-validation and tuning."""
