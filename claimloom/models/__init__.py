"""Machine learning and statistical models of patients, claims and providers."""
