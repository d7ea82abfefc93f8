-- Forms of address that are not first names.
SELECT unnest([
    'dr', 'father', 'reverend', 'capt', 'captain', 'prof', 'sir', 'mrs', 'lord', 'general', 'consul',
    'professor', 'sister', 'lt', 'lieutenant', 'lady', 'mme', 'mlle', 'miss', 'ms', 'colonel', 'col'
]) AS word
