-- uses: patient_registry_table
SELECT id,
       '{' || concat_ws(',',
           '"resourceType":"Patient"',
           '"id":' || to_json(id),
           '"identifier":' || to_json(identifier),
           '"active":' || active,
           '"name":[' || array_to_string(list_transform(name, lambda n: '{' || concat_ws(',',
               '"use":' || to_json(n.use), '"family":' || to_json(n.family), '"given":' || to_json(n.given)
           ) || '}'), ',') || ']',
           '"gender":' || to_json(gender),
           '"birthDate":' || to_json(birthDate),
           '"deceasedDateTime":' || to_json(deceasedDateTime),
           '"address":[' || array_to_string(list_transform(address, lambda a: '{' || concat_ws(',',
               '"use":' || to_json(a.use), '"line":' || to_json(a.line), '"city":' || to_json(a.city),
               '"postalCode":' || to_json(a.postalCode), '"country":' || to_json(a.country),
               '"period":{' || nullif(concat_ws(',',
                   '"start":' || to_json(a.period.start), '"end":' || to_json(a.period."end")), '') || '}'
           ) || '}'), ',') || ']',
           '"extension":' || to_json(extension)
       ) || '}' AS patient_fhir
FROM patient_registry_table
