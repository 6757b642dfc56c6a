"""Person-level statistical models: fatality risk, risk factor effects and age imputation."""
