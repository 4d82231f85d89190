"""Reference values for coded fields in patient records."""

# Accepted gender codes and ICD-10 diagnosis codes, and the core hospital departments.
GENDERS = ("M", "F", "O")
DIAGNOSIS_CODES = ("I10", "E11.9", "F32.9", "M54.5", "J06.9", "Z00.00")
DEPARTMENTS = ("CARDIOLOGY", "NEUROLOGY", "ONCOLOGY", "PEDIATRICS", "GENERAL MEDICINE")
