SELECT *, if(simulation IN (SELECT simulation FROM day_totals), 'too_few_members', 'no_results')
    AS reason
FROM listed ANTI JOIN members USING (comparison_id, simulation)
